SELECT product_id, name, p.category, p.price, stock_quantity, coalesce(sum(units), 0)::BIGINT AS total_sold,
       coalesce(sum(revenue), 0)::BIGINT AS total_revenue, count(DISTINCT day_label) AS days_sold
FROM products p LEFT JOIN {{sales_fact}} USING (product_id)
GROUP BY ALL
ORDER BY total_revenue DESC, product_id
