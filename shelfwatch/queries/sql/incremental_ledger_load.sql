SELECT log_date, count(*) AS txn_count,
    count(*) FILTER (txn_state = 'APPROVED') AS approved_count,
    count(*) FILTER (txn_state = 'REJECTED') AS rejected_count,
    sum(stock_after - stock_before)::BIGINT AS net_units, max(seq) AS last_seq
FROM ledger
GROUP BY log_date
