SELECT item_id, item_name, stock_after AS stock, price, txn_time AS last_update, seq AS last_seq,
    request_type AS last_request_type, quantity AS last_quantity, txn_state AS last_state,
    count(*) OVER (PARTITION BY item_id) AS txn_count
FROM ledger
QUALIFY seq = max(seq) OVER (PARTITION BY item_id)
