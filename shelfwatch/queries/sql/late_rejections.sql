SELECT seq, item_id, make_timestamp(window_us) AS window_time,
    make_timestamp(stream_us) AS stream_time, count(*)::INT AS missed_windows,
    bool_or(start_us % 20000000 = 0) AS missed_tumbling
FROM hopping_hits
WHERE end_us <= stream_us
GROUP BY ALL
