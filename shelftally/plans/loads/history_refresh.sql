WITH steps AS (
    SELECT product_id, date,
           coalesce(stock_quantity - lag(stock_quantity) OVER (PARTITION BY product_id ORDER BY date), 0) AS step
    FROM {{stock_snapshot_upsert}}
    WHERE stock_quantity IS NOT NULL
), moves AS (
    SELECT product_id, date, greatest(step, 0) AS stock_increased, greatest(-step, 0) AS stock_decreased FROM steps
)
SELECT product_id, date::TIMESTAMP AS date, stock_increased, stock_decreased, price, original_price
FROM moves FULL JOIN {{price_snapshot_upsert}} USING (product_id, date)
