WITH settled AS (
    SELECT item_id, (txn_us // 2000000 - back) * 2000000 AS start_us, count(*) AS settled_count
    FROM rejections, range(10) hops(back)
    WHERE txn_us IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 10
)
SELECT item_id, make_timestamp(start_us) AS window_start, rejected_count AS live_count, settled_count,
    CASE WHEN rejected_count = settled_count THEN 'unchanged'
         WHEN rejected_count <> settled_count THEN 'updated'
         WHEN rejected_count IS NULL THEN 'inserted'
         ELSE 'deleted' END AS correction
FROM closed_alerts FULL JOIN settled USING (item_id, start_us)
