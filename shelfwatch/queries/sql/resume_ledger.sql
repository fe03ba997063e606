SELECT seq, item_id, txn_state, stock_after FROM ledger
