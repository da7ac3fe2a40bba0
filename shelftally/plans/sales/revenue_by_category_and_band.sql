WITH banded AS (
    SELECT product_id, p.category, units, revenue,
           CASE WHEN p.price IS NULL THEN 'none' WHEN p.price < 31500 THEN 'low' WHEN p.price <= 75000 THEN 'medium'
                ELSE 'high' END AS band
    FROM products p LEFT JOIN {{reported_sales}} USING (product_id)
)
SELECT ['both', 'category', 'band', 'total'][grouping(category, band) + 1] AS level, category,
       coalesce(band, 'all') AS price_band, count(DISTINCT product_id) AS products,
       coalesce(sum(units), 0)::BIGINT AS units, coalesce(sum(revenue), 0)::BIGINT AS revenue
FROM banded
GROUP BY CUBE (category, band)
