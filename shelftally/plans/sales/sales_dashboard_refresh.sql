WITH peak AS (
    SELECT * FROM {{peak_period}} WHERE grain = 'day'
), sellers AS {{seller_coverage}}
SELECT product_count AS total_products,
       (SELECT count(DISTINCT category) FROM products) AS category_count,
       total_revenue, total_sold, product_count > 0 AND total_sold = 0 AS no_sales,
       (SELECT period::DATE FROM peak) AS peak_day,
       (SELECT revenue FROM peak) AS peak_revenue,
       (SELECT coalesce(string_agg(category, ', ' ORDER BY revenue DESC, category), '') FROM {{leading_categories}})
           AS top_categories,
       (SELECT sellers_with_sales FROM sellers) AS sellers_with_sales,
       (SELECT sellers_without_sales FROM sellers) AS sellers_without_sales
FROM {{sales_totals}}
