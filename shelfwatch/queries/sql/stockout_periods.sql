WITH periods AS (
    SELECT s.item_id, s.seq AS start_seq, min(e.seq) AS end_seq, s.logged_at AS started_at,
        arg_min(e.logged_at, e.seq) AS ended_at
    FROM ledger s
    LEFT JOIN ledger e ON e.item_id = s.item_id AND e.seq > s.seq AND e.stock_after > 0
    WHERE s.stock_before > 0 AND s.stock_after <= 0
    GROUP BY ALL
)
SELECT p.*, count(r.seq) AS rejected_count, coalesce(sum(r.quantity), 0)::BIGINT AS rejected_units
FROM periods p
LEFT JOIN rejections r
    ON r.item_id = p.item_id AND r.seq > start_seq AND coalesce(r.seq < end_seq, true)
GROUP BY ALL
