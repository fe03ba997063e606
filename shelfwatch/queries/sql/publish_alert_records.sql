SELECT lpad(hex(item_id), 16, '0') AS key_hex,
    '{"itemId":' || item_id || ',"rejectedTransactionCount":' || rejected_count
        || ',"message":"Hopping Window captured Potential Fraud Alerts as itemId ' || item_id
        || ' Count ' || rejected_count || '"}' AS record_json
FROM closed_alerts
