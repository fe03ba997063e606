SELECT seq, make_timestamp(event_us) AS event_time, make_timestamp(window_us) AS window_time,
    make_timestamp(stream_us) AS stream_time
FROM timeline
