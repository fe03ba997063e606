SELECT item_id, window_start, window_end, rejected_count,
    'Within 20 seconds and rejected times>=10, Tumbling Window captured rejected inventory '
        || format('transactions as itemId {} Count {}', item_id, rejected_count) AS message
FROM closed_alerts
WHERE is_tumbling
