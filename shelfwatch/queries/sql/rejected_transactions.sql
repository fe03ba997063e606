SELECT seq, item_id, item_name, quantity, price, sender_count, txn_time, request_type,
    stock_after AS stock
FROM rejections
