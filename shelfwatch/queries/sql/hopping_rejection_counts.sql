SELECT item_id, window_start, window_end, rejected_count, closed FROM hopping_counts
