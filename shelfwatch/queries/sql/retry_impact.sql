WITH RECURSIVE originals AS (
    SELECT * FROM ledger l
    WHERE txn_us IS NULL OR seq IN (
        SELECT min(seq) FROM stock_transactions
        GROUP BY item_id, item_name, quantity, price, sender_count, txn_time, txn_state, request_type
    )
), numbered AS MATERIALIZED (
    SELECT item_id, request_type, quantity, txn_state,
        row_number() OVER (PARTITION BY item_id ORDER BY seq) AS n
    FROM originals
), walk(item_id, n, stock, refusals) AS (
    SELECT DISTINCT item_id, 0::BIGINT, 0::BIGINT, 0::BIGINT FROM numbered
    UNION ALL
    SELECT t.item_id, t.n,
        stock + CASE WHEN request_type = 'ADD' THEN coalesce(quantity, 0)
                     WHEN request_type = 'SHIPPING' AND stock >= quantity THEN -quantity
                     ELSE 0 END,
        refusals + CASE WHEN request_type = 'SHIPPING' THEN (stock < quantity)::INT
                        WHEN txn_state = 'REJECTED' THEN 1
                        ELSE 0 END
    FROM walk w JOIN numbered t ON t.item_id = w.item_id AND t.n = w.n + 1
), clean AS (
    SELECT * FROM walk QUALIFY n = max(n) OVER (PARTITION BY item_id)
)
SELECT item_id, count(*) - clean.n AS retry_count, arg_max(stock_after, seq) AS stock,
    count(*) FILTER (txn_state = 'REJECTED') AS rejected_count,
    clean.stock AS clean_stock, refusals AS clean_rejected_count
FROM ledger JOIN clean USING (item_id)
GROUP BY item_id, clean.n, clean.stock, refusals
HAVING count(*) > clean.n
