WITH shapes(size_seconds, hop_seconds) AS (
    VALUES (10, 10), (10, 2), (20, 20), (20, 10), (20, 2), (60, 60), (60, 10)
), settings AS (
    SELECT * FROM shapes, (VALUES (5), (10), (20)) thresholds(threshold)
), hits AS (
    SELECT size_seconds, hop_seconds, item_id, seq, txn_us // 1000000 // hop_seconds - back AS number
    FROM rejections, shapes, range(10) hops(back)
    WHERE txn_us IS NOT NULL AND back < size_seconds // hop_seconds
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY size_seconds, hop_seconds, item_id, number) AS in_window
    FROM hits
)
SELECT s.size_seconds, s.hop_seconds, threshold,
    count(DISTINCT (item_id, number)) FILTER (item_id IS NOT NULL) AS alert_count,
    count(DISTINCT item_id) AS item_count, count(DISTINCT seq) AS covered_rejections
FROM settings s
LEFT JOIN counted c
    ON c.size_seconds = s.size_seconds AND c.hop_seconds = s.hop_seconds AND in_window >= threshold
GROUP BY ALL
