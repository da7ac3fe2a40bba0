WITH entries AS (
    SELECT id, unnest(sales_history) AS sale, price_history FROM warehouse_products
), priced AS (
    SELECT id, sale.date AS sold_on, sale.sold_in_date AS sold,
           list_filter(price_history, lambda e: e.date = sale.date)[-1].price AS price
    FROM entries
    WHERE sale.date IS NOT NULL AND isfinite(sale.sold_in_date) AND sale.sold_in_date > 0
)
SELECT strftime(sold_on, '%Y-%m') AS month, count(DISTINCT id) AS products, sum(sold) AS units,
       sum(if(isfinite(price), sold * price, 0)) AS revenue, sum(if(isfinite(price), 0, sold)) AS unpriced_units
FROM priced
GROUP BY ALL
