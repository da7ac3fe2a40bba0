SELECT grain, period, category, sum(revenue)::BIGINT AS revenue
FROM (
    SELECT unnest(['day', 'week', 'month', 'year']) AS grain,
           unnest([day_label, week_label, month_label, year_label]) AS period, category, revenue
    FROM {{reported_sales}}
)
GROUP BY ALL
ORDER BY grain, period, category NULLS FIRST
