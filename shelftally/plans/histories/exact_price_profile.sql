-- The monthly profile of the price history with exact, instead of estimated, distinct products.
SELECT coalesce(label, 'all') AS period, count(*) AS row_count, min(date) AS first_date, max(date) AS last_date,
       count(DISTINCT product_id) AS unique_products
FROM (SELECT *, strftime(date, '%Y-%m') AS label FROM price_history)
GROUP BY ROLLUP (label)
HAVING count(*) > 0
