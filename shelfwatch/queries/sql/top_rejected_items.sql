SELECT log_date,
    row_number() OVER (PARTITION BY log_date ORDER BY count(*) DESC, item_id)::INT AS item_rank,
    item_id, count(*) AS rejected_count, coalesce(sum(quantity), 0)::BIGINT AS rejected_units,
    count(*) / sum(count(*)) OVER (PARTITION BY log_date) AS day_share
FROM rejections
GROUP BY log_date, item_id
QUALIFY item_rank <= 10
