WITH settings AS (
    SELECT shift::INT AS shift_seconds, window_kind, hop
    FROM range(20) shifts(shift), (VALUES ('tumbling', 20), ('hopping', 2)) kinds(window_kind, hop)
), alerted AS MATERIALIZED (
    SELECT shift_seconds, window_kind, item_id
    FROM rejections, settings, range(10) hops(back)
    WHERE txn_us IS NOT NULL AND back < 20 // hop
    GROUP BY shift_seconds, window_kind, item_id, (txn_us // 1000000 + shift_seconds) // hop - back
    HAVING count(*) >= 10
)
SELECT shift_seconds, window_kind, count(item_id) AS alert_count,
    count(DISTINCT item_id) AS item_count,
    (SELECT count(DISTINCT item_id) FROM alerted) - count(DISTINCT item_id) AS missed_items
FROM settings LEFT JOIN alerted USING (shift_seconds, window_kind)
GROUP BY shift_seconds, window_kind
