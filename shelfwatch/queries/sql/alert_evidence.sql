SELECT seq, item_id, quantity, price, stock_after AS stock, count(*) AS alert_count,
    min(window_start) AS first_window_start, max(window_start) AS last_window_start
FROM hopping_hits JOIN closed_alerts USING (item_id, start_us)
WHERE end_us > stream_us
GROUP BY ALL
