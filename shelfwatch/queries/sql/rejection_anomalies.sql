WITH daily AS (
    SELECT item_id, log_date, count(*) AS n FROM rejections GROUP BY ALL
), compared AS (
    SELECT d.item_id, d.log_date, d.n, coalesce(sum(p.n), 0) AS s, coalesce(sum(p.n * p.n), 0) AS q
    FROM daily d
    LEFT JOIN daily p ON p.item_id = d.item_id AND d.log_date - p.log_date BETWEEN 1 AND 7
    GROUP BY ALL
)
SELECT item_id, log_date, n AS rejected_count, s / 7 AS baseline_mean,
    sqrt(7 * q - s * s) / 7 AS baseline_stddev
FROM compared
WHERE n >= 10 AND 7 * n > s AND (7 * n - s) * (7 * n - s) > 9 * (7 * q - s * s)
    AND log_date - 7 >= (SELECT make_timestamp(epoch_us(min(logged_at)))::DATE FROM stock_transactions)
