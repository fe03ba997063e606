WITH spans AS (
    SELECT DISTINCT item_id, txn_us, count(*) OVER (
        PARTITION BY item_id ORDER BY txn_us RANGE BETWEEN 19999999 PRECEDING AND CURRENT ROW
    ) AS in_span
    FROM rejections
    WHERE txn_us IS NOT NULL
), marked AS (
    SELECT *, txn_us - lag(txn_us) OVER (PARTITION BY item_id ORDER BY txn_us) >= 20000000 AS is_new
    FROM spans
    WHERE in_span >= 10
), numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY item_id ORDER BY txn_us) AS burst
    FROM marked
), alerted AS (
    SELECT item_id, (txn_us // 2000000 - back) * 2000000 AS start_us
    FROM rejections, range(10) hops(back)
    GROUP BY ALL
    HAVING count(*) >= 10
)
SELECT t.item_id, make_timestamp(min(txn_us)) AS first_trigger,
    make_timestamp(max(txn_us)) AS last_trigger, max(in_span) AS peak_count,
    count(*) FILTER (start_us % 20000000 = 0) > 0 AS tumbling_caught,
    count(start_us) > 0 AS hopping_caught
FROM numbered t
LEFT JOIN alerted a ON a.item_id = t.item_id AND txn_us BETWEEN start_us AND start_us + 19999999
GROUP BY t.item_id, burst
