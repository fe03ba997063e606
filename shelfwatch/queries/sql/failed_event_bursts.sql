WITH hits AS (
    SELECT user_id, epoch_us(ts) // 43200000000 - back AS hop
    FROM events, range(10) hops(back)
    WHERE event_type = 'error' AND user_id IS NOT NULL AND ts IS NOT NULL
)
SELECT user_id, make_timestamp(hop * 43200000000) AS window_start,
    make_timestamp((hop + 10) * 43200000000) AS window_end, count(*) AS failure_count,
    hop % 10 = 0 AS is_tumbling
FROM hits
GROUP BY user_id, hop
HAVING count(*) >= 5
