WITH closings AS (
    SELECT window_end, min(seq) AS closing_seq
    FROM (SELECT DISTINCT window_end FROM closed_alerts)
    JOIN timed_rejections ON window_us >= epoch_us(window_end)
    GROUP BY ALL
)
SELECT a.item_id, window_start, window_end, rejected_count, closing_seq, logged_at AS raised_at,
    (logged_us - epoch_us(window_end)) / 1e6 AS delay_seconds
FROM closed_alerts a JOIN closings USING (window_end) JOIN timed_rejections ON seq = closing_seq
