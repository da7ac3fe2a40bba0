SELECT (SELECT count(*) FROM products) AS product_rows,
       (SELECT count(*) FROM stock_history) AS stock_history_rows,
       (SELECT count(*) FROM price_history) AS price_history_rows,
       count(*) AS range_rows, min(date) AS first_date, max(date) AS last_date,
       count(DISTINCT product_id) AS unique_products
FROM price_history
WHERE date::DATE BETWEEN DATE '2025-03-01' AND DATE '2025-03-31'
