SELECT category, count(DISTINCT p.product_id) AS products, count(s.line_no) AS sale_rows,
       coalesce(sum(stock_decreased), 0)::DECIMAL(38, 0) AS total_sold,
       coalesce(sum(stock_decreased::HUGEINT * price), 0)::DECIMAL(38, 0) AS total_revenue,
       min(s.date) AS first_sale, max(s.date) AS last_sale
FROM {{product_normalize}} p
LEFT JOIN (SELECT * FROM {{stock_history_unnest}} WHERE stock_decreased > 0) s ON s.product_id = p.product_id
WHERE category IS NOT NULL
GROUP BY category
