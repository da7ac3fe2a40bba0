SELECT product_id, observed_at::DATE AS date, last(total_sold ORDER BY observed_at, seq) AS total_sold,
       sum(greatest(step, 0))::BIGINT AS sold_in_date
FROM (
    SELECT *, total_sold - lag(total_sold) OVER (PARTITION BY product_id ORDER BY observed_at, seq) AS step
    FROM (SELECT DISTINCT * FROM observations WHERE product_id IS NOT NULL AND total_sold IS NOT NULL)
)
GROUP BY ALL
