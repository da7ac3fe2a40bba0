WITH recorded AS (
    SELECT product_id, date, arg_max(price, id) AS price_then FROM price_history WHERE price IS NOT NULL GROUP BY ALL
)
SELECT month_label AS month, category, sum(units)::BIGINT AS units,
       coalesce(sum(units * price_then), 0)::BIGINT AS revenue_then,
       coalesce(sum(units) FILTER (price_then IS NULL), 0)::BIGINT AS unpriced_units,
       coalesce(sum(revenue), 0)::BIGINT AS revenue_now
FROM {{sales_fact}} s ASOF LEFT JOIN recorded r ON r.product_id = s.product_id AND r.date <= s.date
GROUP BY ALL
