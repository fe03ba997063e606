SELECT s.item_id, s.seq AS start_seq, s.logged_at AS started_at,
    s.logged_at + INTERVAL 1 HOUR AS due_at
FROM ledger s
LEFT JOIN ledger e ON e.item_id = s.item_id AND e.seq > s.seq AND e.stock_after > 0
WHERE s.stock_before > 0 AND s.stock_after <= 0
GROUP BY s.item_id, s.seq, s.logged_at
HAVING coalesce(arg_min(e.logged_at, e.seq), (SELECT max(logged_at) FROM ledger)) > due_at
