WITH newest AS (
    SELECT * FROM stock_snapshots QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY date DESC) = 1
)
SELECT coalesce(p.product_id, s.product_id) AS product_id, p.stock_quantity AS current_stock, p.date AS product_date,
       s.stock_quantity AS snapshot_stock, s.date AS snapshot_date,
       CASE WHEN p.product_id IS NULL THEN false WHEN s.product_id IS NULL THEN true
            ELSE p.stock_quantity IS NOT DISTINCT FROM s.stock_quantity END AS consistent
FROM products p FULL JOIN newest s ON s.product_id = p.product_id
