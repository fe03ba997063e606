WITH placed AS (
    SELECT *, max(coalesce(txn_us, logged_us)) OVER (PARTITION BY item_id ORDER BY seq) AS window_us
    FROM ledger
)
SELECT item_id, make_timestamp((window_us // 2000000 - back) * 2000000) AS window_start,
    window_start + INTERVAL 20 SECOND AS window_end, seq AS trigger_seq, logged_at AS alerted_at
FROM placed, range(10) hops(back)
WHERE txn_state = 'REJECTED'
QUALIFY row_number() OVER (PARTITION BY item_id, window_start ORDER BY seq) = 10
