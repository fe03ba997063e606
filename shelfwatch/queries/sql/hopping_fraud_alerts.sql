SELECT item_id, window_start, window_end, rejected_count,
    format('Hopping Window captured Potential Fraud Alerts as itemId {} Count {}',
        item_id, rejected_count) AS message
FROM closed_alerts
