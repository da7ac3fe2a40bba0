SELECT product_id, observed_at::DATE AS date, last(stock_quantity ORDER BY observed_at, seq) AS stock_quantity,
       sum(greatest(step, 0))::BIGINT AS stock_increased, sum(greatest(-step, 0))::BIGINT AS stock_decreased
FROM (
    SELECT *, stock_quantity - lag(stock_quantity) OVER same_day AS step
    FROM (SELECT DISTINCT * FROM observations WHERE product_id IS NOT NULL AND stock_quantity IS NOT NULL)
    WINDOW same_day AS (PARTITION BY product_id, observed_at::DATE ORDER BY observed_at, seq)
)
GROUP BY ALL
