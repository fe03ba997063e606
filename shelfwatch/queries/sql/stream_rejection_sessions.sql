WITH marked AS (
    SELECT *, logged_us - lag(logged_us) OVER (PARTITION BY item_id ORDER BY logged_us) > 20000000
        AS is_new
    FROM rejections
), numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY item_id ORDER BY logged_us) AS run
    FROM marked
)
SELECT item_id, min(logged_at) AS first_at, max(logged_at) AS last_at, count(*) AS rejected_count,
    coalesce(sum(quantity), 0)::BIGINT AS rejected_units
FROM numbered
GROUP BY item_id, run
HAVING count(*) >= 10
