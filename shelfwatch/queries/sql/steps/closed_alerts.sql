SELECT * FROM hopping_counts WHERE closed AND rejected_count >= 10
