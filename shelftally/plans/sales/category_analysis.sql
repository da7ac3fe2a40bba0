SELECT p.category, count(*) AS product_count, count(DISTINCT product_id) AS distinct_products,
       coalesce(sum(revenue), 0)::BIGINT AS total_revenue, coalesce(sum(units), 0)::BIGINT AS total_sold
FROM products p LEFT JOIN {{sales_fact}} USING (product_id)
WHERE p.category IS NOT NULL
GROUP BY ALL
ORDER BY total_revenue DESC, p.category
