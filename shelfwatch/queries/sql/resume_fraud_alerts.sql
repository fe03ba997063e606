SELECT item_id, window_start, window_end, rejected_count FROM closed_alerts
