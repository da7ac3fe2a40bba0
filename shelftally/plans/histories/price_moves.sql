SELECT *, 100 * (price - previous_price)::DOUBLE / previous_price AS change_percent
FROM (
    SELECT id, product_id, date, price, lag(price) OVER timeline AS previous_price,
           lag(date) OVER timeline AS previous_date
    FROM price_history
    WHERE price > 0
    WINDOW timeline AS (PARTITION BY product_id ORDER BY date, id)
)
WHERE price <> previous_price
