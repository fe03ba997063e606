WITH typed AS (
    SELECT *, if(upper(request_state) IN ('ADD', 'SHIPPING'), upper(request_state), NULL) AS request_type
    FROM stock_requests
)
SELECT request_id,
    CASE WHEN request_type IS NULL THEN 'invalid_type'
         WHEN typed.price IS NULL THEN 'price_required'
         WHEN quantity IS NULL THEN 'quantity_required'
         WHEN NOT abs(typed.price) < 1e16 THEN 'price_out_of_range'
         ELSE 'accepted' END AS outcome,
    request_type,
    if(abs(typed.price) < 1e16, printf('%.2f', typed.price), NULL)::DECIMAL(18, 2) AS price,
    if(outcome = 'accepted', date_trunc('second', make_timestamp(epoch_us(received_at))), NULL)
        AS txn_time
FROM typed
