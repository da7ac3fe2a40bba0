WITH records AS (
    SELECT product_id, date, true AS is_stock, stock_decreased FROM {{stock_history_unnest}}
    UNION ALL
    SELECT product_id, date, false, 0 FROM {{price_history_unnest}}
), requests (range_name, first_day, last_day) AS (
    VALUES ('week', DATE '2025-12-01', DATE '2025-12-07'), ('month', DATE '2025-03-01', DATE '2025-03-31'),
           ('open', DATE '2025-09-05', DATE 'infinity')
)
SELECT range_name, product_id, category, count(*) FILTER (is_stock) AS stock_records,
       count(*) FILTER (NOT is_stock) AS price_records, min(r.date) AS first_date, max(r.date) AS last_date,
       sum(stock_decreased)::DECIMAL(38, 0) AS units, (sum(stock_decreased) * price)::DECIMAL(38, 0) AS revenue
FROM records r
JOIN {{product_normalize}} p USING (product_id)
JOIN requests ON r.date::DATE BETWEEN first_day AND last_day
GROUP BY range_name, product_id, category, price
