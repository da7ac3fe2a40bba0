WITH winners AS (
    SELECT *, min(observed_at) OVER (PARTITION BY product_id) AS first_seen
    FROM observations
    WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY observed_at DESC, seq DESC) = 1
), written AS (
    SELECT w.product_id, p.mongo_id, p.original_id, w.category, w.name, w.price, w.promotion,
           w.observed_at::DATE::TIMESTAMP AS date, w.original_price, w.stock_quantity, w.total_sold,
           if(p.product_id IS NULL, w.first_seen, p.created_at) AS created_at, w.observed_at AS updated_at
    FROM winners w LEFT JOIN products p ON p.product_id = w.product_id
    WHERE p.updated_at IS NULL OR p.updated_at <= w.observed_at
)
SELECT * FROM written
UNION ALL BY NAME
SELECT * FROM products ANTI JOIN written USING (product_id)
