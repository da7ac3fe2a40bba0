SELECT day_label AS period, coalesce(l.category, 'Khác') AS category, sum(s.revenue)::BIGINT AS revenue
FROM {{reported_sales}} s LEFT JOIN {{leading_categories}} l ON l.category = s.category
GROUP BY ALL
