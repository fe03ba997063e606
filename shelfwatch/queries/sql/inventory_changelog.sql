SELECT seq, item_id, item_name, stock_after AS stock, price, txn_time AS last_update,
    struct_pack(item_id, item_name, quantity, price, sender_count, txn_time, txn_state, request_type)
        AS latest_transaction
FROM ledger
