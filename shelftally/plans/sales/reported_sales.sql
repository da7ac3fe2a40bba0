-- The sales of the standard date range, with a null price worth nothing.
SELECT * REPLACE (coalesce(revenue, 0) AS revenue)
FROM {{sales_fact}}
WHERE day_label BETWEEN '2025-09-05' AND '2026-01-15'
