WITH marked AS (
    SELECT *, window_start > lag(window_end) OVER (PARTITION BY item_id ORDER BY start_us) AS is_new
    FROM closed_alerts
), numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY item_id ORDER BY start_us) AS incident
    FROM marked
)
SELECT item_id, min(window_start) AS incident_start, max(window_end) AS incident_end,
    count(*) AS alert_count, max(rejected_count) AS peak_count,
    first(window_start ORDER BY rejected_count DESC, start_us) AS peak_window_start
FROM numbered
GROUP BY item_id, incident
