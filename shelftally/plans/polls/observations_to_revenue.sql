WITH newest AS (
    SELECT product_id, category, coalesce(price, 0) AS price
    FROM observations
    WHERE stock_quantity IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY observed_at DESC, seq DESC) = 1
)
SELECT date, category, count(*) AS products, sum(stock_decreased)::BIGINT AS units,
       sum(stock_decreased * price)::BIGINT AS revenue
FROM {{daily_stock_movement}} JOIN newest USING (product_id)
WHERE stock_decreased > 0
GROUP BY ALL
