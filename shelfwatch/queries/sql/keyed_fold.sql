WITH RECURSIVE moves AS MATERIALIZED (
    SELECT item_id, quantity, request_type, row_number() OVER (PARTITION BY item_id ORDER BY seq) AS n
    FROM stock_transactions
    WHERE item_id IS NOT NULL AND quantity > 0 AND request_type IN ('ADD', 'SHIPPING')
), walk(item_id, n, request_type, stock, run) AS (
    SELECT DISTINCT item_id, 0::BIGINT, '', 0::BIGINT, 0::BIGINT FROM moves
    UNION ALL
    SELECT m.item_id, m.n, m.request_type,
        CASE WHEN quantity > if(m.request_type = 'ADD', 1000 - stock, stock) THEN stock
             WHEN m.request_type = 'ADD' THEN stock + quantity
             ELSE stock - quantity END,
        if(quantity > if(m.request_type = 'ADD', 1000 - stock, stock), run + 1, 0)
    FROM walk w JOIN moves m ON m.item_id = w.item_id AND m.n = w.n + 1
)
SELECT item_id, arg_max(stock, n) AS stock,
    count(*) FILTER (run > 0 AND request_type = 'ADD') AS refused_additions,
    count(*) FILTER (run > 0 AND request_type = 'SHIPPING') AS refused_shipments,
    max(run) AS longest_refusal_run
FROM walk
GROUP BY item_id
