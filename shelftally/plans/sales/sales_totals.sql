SELECT (SELECT count(*) FROM products) AS product_count,
       coalesce(sum(revenue), 0)::BIGINT AS total_revenue, coalesce(sum(units), 0)::BIGINT AS total_sold
FROM {{reported_sales}}
