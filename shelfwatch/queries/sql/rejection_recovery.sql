SELECT r.seq, r.item_id, r.quantity, r.quantity - r.stock_before AS shortfall,
    min(l.seq) AS covered_seq, arg_min(l.logged_us - r.logged_us, l.seq) / 1000000 AS wait_seconds
FROM rejections r
LEFT JOIN ledger l ON l.item_id = r.item_id AND l.seq > r.seq AND l.stock_after >= r.quantity
WHERE r.request_type = 'SHIPPING'
GROUP BY ALL
