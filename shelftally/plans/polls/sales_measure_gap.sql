SELECT product_id, count(*) AS polls, count(DISTINCT observed_at::DATE) AS days, sum(ordered)::BIGINT AS counter_units,
       sum(if(same_day, fallen, 0))::BIGINT AS stock_units, sum(if(same_day, 0, fallen))::BIGINT AS overnight_units,
       counter_units - stock_units AS gap
FROM (
    SELECT *, greatest(total_sold - lag(total_sold) OVER timeline, 0) AS ordered,
           greatest(lag(stock_quantity) OVER timeline - stock_quantity, 0) AS fallen,
           observed_at::DATE = lag(observed_at::DATE) OVER timeline AS same_day
    FROM {{usable_observations}}
    WINDOW timeline AS (PARTITION BY product_id ORDER BY observed_at, seq)
)
GROUP BY product_id
