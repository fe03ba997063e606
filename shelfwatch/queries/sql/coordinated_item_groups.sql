WITH RECURSIVE bursts AS MATERIALIZED (
    SELECT item_id, txn_us // 20000000 AS number, count(*) OVER (PARTITION BY item_id) AS total
    FROM rejections
    WHERE txn_us IS NOT NULL
    GROUP BY item_id, number
    HAVING count(*) >= 10
), links AS MATERIALIZED (
    SELECT a.item_id, b.item_id AS other_id
    FROM bursts a JOIN bursts b ON a.number = b.number AND a.item_id <> b.item_id
    GROUP BY a.item_id, b.item_id, a.total, b.total
    HAVING count(DISTINCT a.number // 4320) >= 2 AND 10 * count(*) >= greatest(a.total, b.total)
), reached(item_id, other_id) AS (
    SELECT DISTINCT item_id, item_id FROM links
    UNION
    SELECT r.item_id, l.other_id FROM reached r JOIN links l ON l.item_id = r.other_id
)
SELECT item_id, min(other_id) AS group_id, count(*) AS group_size,
    (SELECT count(*) FROM links WHERE links.item_id = reached.item_id) AS link_count
FROM reached
GROUP BY item_id
