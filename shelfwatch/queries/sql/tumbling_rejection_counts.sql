SELECT item_id, window_start, window_end, rejected_count FROM hopping_counts WHERE is_tumbling
