WITH moments AS (
    SELECT item_id, logged_us, max(seq) AS seq, arg_max(stock_after, seq) AS stock
    FROM ledger
    GROUP BY item_id, logged_us
)
SELECT request_id, r.item_id, quantity, m.seq AS ledger_seq, coalesce(m.stock, 0) AS stock,
    coalesce(m.stock, 0) >= quantity AS would_ship
FROM stock_requests r
ASOF LEFT JOIN moments m ON m.item_id = r.item_id AND epoch_us(r.received_at) >= m.logged_us
WHERE upper(request_state) = 'SHIPPING' AND r.item_id IS NOT NULL AND quantity IS NOT NULL
