SELECT count(*) FILTER (total_sold > 0) AS sellers_with_sales, count(*) FILTER (total_sold = 0) AS sellers_without_sales
FROM {{best_sellers}}
