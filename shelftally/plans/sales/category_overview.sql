SELECT count(*) AS categories, coalesce(sum(a.total_revenue), 0)::BIGINT AS total_revenue,
       avg(a.total_revenue) AS mean_revenue
FROM {{category_analysis}} a
