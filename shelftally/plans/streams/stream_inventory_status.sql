WITH products AS (
    SELECT * FROM observations
    WHERE product_id IS NOT NULL AND stock_quantity IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY observed_at DESC, seq DESC) = 1
)
SELECT category, status, count(*) AS products, sum(stock_quantity)::BIGINT AS total_stock
FROM {{inventory_status}}
GROUP BY ALL
