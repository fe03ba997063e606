WITH positions AS (
    SELECT d.log_date, l.stock_after AS stock, l.price
    FROM (SELECT DISTINCT log_date FROM ledger) d
    JOIN ledger l ON l.log_date <= d.log_date
    QUALIFY l.seq = max(l.seq) OVER (PARTITION BY d.log_date, l.item_id)
)
SELECT log_date, count(*) AS known_items, count(*) FILTER (stock > 0) AS stocked_items,
    sum(greatest(stock, 0))::BIGINT AS total_units,
    sum(greatest(stock, 0)::DECIMAL(20, 0) * coalesce(price, 0))::DECIMAL(38, 2) AS total_value,
    count(*) FILTER (stock > 0 AND price IS NULL) AS unpriced_items
FROM positions
GROUP BY log_date
