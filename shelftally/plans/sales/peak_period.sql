SELECT *
FROM (SELECT grain, period, sum(revenue)::BIGINT AS revenue FROM {{revenue_by_category_period}} GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY grain ORDER BY revenue DESC, period) = 1
