SELECT id, product_id, h.date, category, stock_decreased AS units, price, stock_decreased * price AS revenue,
       CASE WHEN price < 31500 THEN 'low' WHEN price <= 75000 THEN 'medium' WHEN price > 75000 THEN 'high' END
           AS price_band,
       strftime(h.date, '%Y-%m-%d') AS day_label, strftime(h.date, '%Y-W%U') AS week_label,
       strftime(h.date, '%Y-%m') AS month_label, strftime(h.date, '%Y') AS year_label
FROM stock_history h JOIN products USING (product_id)
WHERE stock_decreased > 0
