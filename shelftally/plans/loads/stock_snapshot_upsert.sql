WITH merged AS (
    SELECT product_id, date, stock_quantity, created_at
    FROM (
        SELECT * FROM stock_snapshots
        UNION ALL BY NAME
        SELECT product_id, observed_at::DATE AS date, stock_quantity, observed_at AS created_at, seq
        FROM observations
        WHERE product_id IS NOT NULL AND stock_quantity IS NOT NULL
    )
    QUALIFY row_number() OVER (PARTITION BY product_id, date
        ORDER BY created_at DESC NULLS LAST, seq DESC NULLS LAST) = 1
)
SELECT m.*,
       CASE WHEN s.product_id IS NULL THEN 'inserted'
            WHEN m.stock_quantity IS DISTINCT FROM s.stock_quantity THEN 'updated'
            WHEN m.created_at IS DISTINCT FROM s.created_at THEN 'updated'
            ELSE 'unchanged'
       END AS action
FROM merged m LEFT JOIN stock_snapshots s ON s.product_id = m.product_id AND s.date = m.date
