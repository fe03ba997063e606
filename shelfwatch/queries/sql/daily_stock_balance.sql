SELECT item_id, log_date, arg_min(stock_before, seq) AS opening_stock,
    coalesce(sum(quantity) FILTER (request_type = 'ADD'), 0)::BIGINT AS added_units,
    coalesce(sum(quantity) FILTER (request_type = 'SHIPPING' AND txn_state = 'APPROVED'), 0)::BIGINT
        AS shipped_units,
    arg_max(stock_after, seq) AS closing_stock, min(stock_after) AS lowest_stock,
    count(*) FILTER (txn_state = 'REJECTED') AS rejected_count
FROM ledger
GROUP BY item_id, log_date
