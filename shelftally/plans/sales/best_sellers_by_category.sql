SELECT *,
       count(*) FILTER (total_sold > 0) OVER (PARTITION BY category) AS with_sales,
       count(*) FILTER (total_sold = 0) OVER (PARTITION BY category) AS without_sales
FROM (
    SELECT category, row_number() OVER (PARTITION BY category ORDER BY total_sold DESC, product_id)::INT AS rank,
           product_id, product_name, total_sold
    FROM {{seller_candidates}}
)
WHERE category IS NOT NULL AND rank <= 10
