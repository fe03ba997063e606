SELECT (SELECT count(*) FROM stock_transactions) AS input_rows,
    (SELECT count(*) FROM stock_transactions WHERE item_id IS NULL) AS keyless_rows,
    (SELECT count(item_id) FROM stock_transactions
     WHERE request_type = 'SHIPPING' AND quantity IS NULL) AS unquantified_rows,
    count(*) FILTER (txn_state = 'APPROVED') AS approved_rows,
    count(*) FILTER (txn_state = 'REJECTED') AS rejected_rows,
    count(*) FILTER (coalesce(txn_state, '') NOT IN ('APPROVED', 'REJECTED')) AS undecided_rows,
    min(stock_after) AS min_stock, max(stock_after) AS max_stock, max(txn_time) AS max_txn_time
FROM ledger
