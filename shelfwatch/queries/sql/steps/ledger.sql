-- Every decidable transaction with its stock before and after, and its decided state.
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY seq) AS n
    FROM stock_transactions
    WHERE item_id IS NOT NULL AND (request_type IS DISTINCT FROM 'SHIPPING' OR quantity IS NOT NULL)
), walk(item_id, n, stock_before, stock_after) AS (
    SELECT DISTINCT item_id, 0::BIGINT, 0::BIGINT, 0::BIGINT FROM numbered
    UNION ALL
    SELECT t.item_id, t.n, w.stock_after, w.stock_after + CASE
        WHEN t.request_type = 'ADD' THEN coalesce(t.quantity, 0)
        WHEN t.request_type = 'SHIPPING' AND w.stock_after >= t.quantity THEN -t.quantity
        ELSE 0 END
    FROM walk w JOIN numbered t ON t.item_id = w.item_id AND t.n = w.n + 1
)
SELECT seq, item_id, item_name, quantity, price, sender_count, request_type,
    stock_before, stock_after,
    CASE WHEN request_type = 'SHIPPING' AND stock_before < quantity THEN 'REJECTED'
         WHEN request_type IN ('ADD', 'SHIPPING') THEN 'APPROVED'
         ELSE txn_state END AS txn_state,
    epoch_us(txn_time) AS txn_us,
    make_timestamp(epoch_us(txn_time)) AS txn_time,
    epoch_us(logged_at) AS logged_us,
    make_timestamp(epoch_us(logged_at)) AS logged_at,
    make_timestamp(epoch_us(logged_at))::DATE AS log_date
FROM numbered JOIN walk USING (item_id, n)
