WITH missed AS (
    SELECT seq, stream_us, count(*) AS windows FROM hopping_hits WHERE end_us <= stream_us GROUP BY ALL
), setters AS (
    SELECT * FROM timed_rejections QUALIFY row_number() OVER (PARTITION BY stream_us ORDER BY seq) = 1
)
SELECT make_timestamp(stream_us) AS stream_time, setters.seq, item_id,
    (stream_us - logged_us) / 1e6 AS lead_seconds,
    count(*) AS late_count, count(*) FILTER (windows = 10) AS lost_count
FROM setters JOIN missed USING (stream_us)
GROUP BY ALL
