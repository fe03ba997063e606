WITH settings(grace_seconds) AS (
    VALUES (0), (2), (10), (60), (600)
), hits AS (
    SELECT *, end_us + grace_seconds * 1000000 AS closes_us FROM hopping_hits, settings
), alerted AS (
    SELECT grace_seconds, item_id
    FROM hits
    WHERE closes_us > stream_us AND closes_us <= final_us
    GROUP BY grace_seconds, item_id, start_us
    HAVING count(*) >= 10
), late AS (
    SELECT grace_seconds, count(*) AS missed
    FROM hits
    WHERE closes_us <= stream_us
    GROUP BY grace_seconds, seq
)
SELECT grace_seconds, count(item_id) AS alert_count, count(DISTINCT item_id) AS item_count,
    count(missed) AS late_count, count(*) FILTER (missed = 10) AS lost_count
FROM (FROM settings UNION ALL BY NAME FROM alerted UNION ALL BY NAME FROM late)
GROUP BY grace_seconds
