SELECT item_id, start_us, make_timestamp(start_us) AS window_start,
    make_timestamp(end_us) AS window_end, end_us <= final_us AS closed,
    start_us % 20000000 = 0 AS is_tumbling, final_us, count(*) AS rejected_count
FROM hopping_hits
WHERE end_us > stream_us
GROUP BY ALL
