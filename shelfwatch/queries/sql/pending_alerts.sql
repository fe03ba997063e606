SELECT item_id, window_start, window_end, rejected_count, make_timestamp(final_us) AS stream_time
FROM hopping_counts
WHERE NOT closed AND rejected_count >= 10
