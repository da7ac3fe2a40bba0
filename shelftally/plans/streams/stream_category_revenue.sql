SELECT date::DATE AS date, category, count(*) AS sale_rows, sum(units)::BIGINT AS units,
       coalesce(sum(revenue), 0)::BIGINT AS revenue
FROM {{sales_fact}}
GROUP BY ALL
