SELECT count(DISTINCT product_id) AS product_count,
       coalesce(sum(revenue) FILTER (price_band = 'medium'), 0)::BIGINT AS total_revenue,
       coalesce(sum(units), 0)::BIGINT AS total_sold,
       1::BIGINT AS category_count,
       count(*) > 0 AND count(units) = 0 AS no_sales
FROM products p LEFT JOIN {{reported_sales}} USING (product_id)
WHERE rtrim(strip_accents(lower(p.category)), ' ') = 'tra-va-ca-phe' AND contains(strip_accents(lower(name)), 'ca phe')
