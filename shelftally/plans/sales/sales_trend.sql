WITH days AS (
    SELECT unnest(generate_series(DATE '2025-09-05', DATE '2026-01-15', INTERVAL 1 DAY))::DATE AS d
), periods AS (
    SELECT 'day' AS grain, strftime(d, '%Y-%m-%d') AS period FROM days
    UNION ALL SELECT 'month', strftime(d, '%Y-%m') FROM days WHERE d = last_day(d)
    UNION ALL SELECT 'year', strftime(d, '%Y') FROM days WHERE strftime(d, '%m-%d') = '12-31'
)
SELECT grain, period, coalesce(sum(revenue), 0)::BIGINT AS revenue
FROM periods LEFT JOIN {{revenue_by_category_period}} USING (grain, period)
GROUP BY ALL
