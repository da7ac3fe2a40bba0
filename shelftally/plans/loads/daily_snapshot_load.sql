WITH observations AS (
    SELECT * FROM {{lenient_observations}} WHERE category IN (SELECT slug FROM {{category_slugs}})
), prices AS (
    SELECT product_id, count(*) AS days FROM {{price_snapshot_upsert}} GROUP BY product_id
), levels AS (
    SELECT product_id, count(*) AS days FROM {{stock_snapshot_upsert}} GROUP BY product_id
)
SELECT product_id, category, name, price, original_price, promotion, stock_quantity, total_sold, date, created_at,
       updated_at, coalesce(prices.days, 0) AS price_days, coalesce(levels.days, 0) AS stock_days
FROM {{product_upsert}} LEFT JOIN prices USING (product_id) LEFT JOIN levels USING (product_id)
