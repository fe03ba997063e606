WITH RECURSIVE movements AS (
    SELECT event_id, user_id, epoch_us(ts) AS us, floor(value)::BIGINT + 1 AS units,
        event_type IS DISTINCT FROM 'signup' AS withdraws
    FROM events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL AND abs(value) < 1e12
), ordered AS (
    SELECT *, row_number() OVER (ORDER BY event_id, us, user_id, withdraws, units) AS seq
    FROM movements
), numbered AS MATERIALIZED (
    SELECT *, row_number() OVER own AS n, max(us) OVER own AS window_us
    FROM ordered
    WINDOW own AS (PARTITION BY user_id ORDER BY seq)
), walk(user_id, n, balance, refused) AS (
    SELECT DISTINCT user_id, 0::BIGINT, 0::BIGINT, false FROM numbered
    UNION ALL
    SELECT m.user_id, m.n,
        balance + CASE WHEN NOT withdraws THEN units WHEN units > balance THEN 0 ELSE -units END,
        withdraws AND units > balance
    FROM walk w JOIN numbered m ON m.user_id = w.user_id AND m.n = w.n + 1
), refusals AS (
    SELECT user_id, window_us, max(window_us) OVER (ORDER BY seq) AS stream_us,
        max(window_us) OVER () AS final_us
    FROM numbered JOIN walk USING (user_id, n)
    WHERE refused
), hits AS (
    SELECT *, (window_us // 43200000000 - back) * 43200000000 AS start_us,
        start_us + 432000000000 AS end_us
    FROM refusals, range(10) hops(back)
)
SELECT user_id, make_timestamp(start_us) AS window_start, make_timestamp(end_us) AS window_end,
    count(*) AS rejected_count
FROM hits
WHERE end_us > stream_us AND end_us <= final_us
GROUP BY ALL
HAVING count(*) >= 10
