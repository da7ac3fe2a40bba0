-- Daily sales, stock movements and prices side by side, from the usable observations.
WITH complete AS MATERIALIZED {{usable_observations}}
SELECT * FROM (
    WITH observations AS (FROM complete)
    SELECT *
    FROM {{daily_sales}} JOIN {{daily_stock_movement}} USING (product_id, date)
    JOIN {{daily_price}} USING (product_id, date)
)
