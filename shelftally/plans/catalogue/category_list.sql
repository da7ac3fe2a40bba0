SELECT category, row_number() OVER (ORDER BY category)::INT AS rank
FROM (SELECT DISTINCT category FROM products WHERE category IS NOT NULL)
