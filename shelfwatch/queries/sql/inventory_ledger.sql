SELECT seq, item_id, request_type, quantity, txn_state, stock_before, stock_after FROM ledger
