SELECT item_id, make_timestamp((logged_us // 2000000 - back) * 2000000) AS window_start,
    window_start + INTERVAL 20 SECOND AS window_end, count(*) AS rejected_count
FROM rejections, range(10) hops(back)
GROUP BY item_id, window_start
HAVING count(*) >= 10 AND window_end <= (SELECT max(logged_at) FROM rejections)
