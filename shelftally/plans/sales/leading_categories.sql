-- The five named categories with the most revenue.
SELECT category, sum(revenue) AS revenue
FROM {{reported_sales}}
WHERE category IS NOT NULL
GROUP BY category
ORDER BY revenue DESC, category
LIMIT 5
