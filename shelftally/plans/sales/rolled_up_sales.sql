WITH sold AS (
    SELECT product_id, date::DATE AS day, stock_decreased AS units,
           date::DATE BETWEEN '2025-09-05' AND '2026-01-15' AS in_range
    FROM stock_history
    WHERE stock_decreased > 0
)
SELECT product_id, category, price,
       coalesce(sum(units) FILTER (in_range), 0)::BIGINT AS units, count(units) FILTER (in_range) AS sale_rows,
       coalesce(sum(sold.units), 0)::BIGINT AS all_units, count(sold.units) AS all_sale_rows,
       count(DISTINCT day) AS days_sold
FROM products LEFT JOIN sold USING (product_id)
GROUP BY product_id, category, price
