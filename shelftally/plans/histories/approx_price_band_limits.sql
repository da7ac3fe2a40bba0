WITH sorted AS (
    SELECT category, count(*) AS price_rows, count(*) FILTER (h.price < 31500) AS low_rows,
           count(*) FILTER (h.price BETWEEN 31500 AND 75000) AS medium_rows,
           count(*) FILTER (h.price > 75000) AS high_rows,
           list(h.price ORDER BY h.price) AS prices
    FROM price_history h JOIN products USING (product_id)
    WHERE h.price > 0 AND category IS NOT NULL
    GROUP BY category
)
SELECT * EXCLUDE (prices), prices[ceil(price_rows / 3)::BIGINT] AS lower_third,
       prices[ceil(price_rows / 2)::BIGINT] AS median_price, prices[ceil(2 * price_rows / 3)::BIGINT] AS upper_third
FROM sorted
