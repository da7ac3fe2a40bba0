-- Products that sold in the standard date range or have never sold, with their units in that range.
SELECT category, p.product_id, name AS product_name, coalesce(sum(stock_decreased), 0)::BIGINT AS total_sold
FROM products p LEFT JOIN (FROM stock_history WHERE stock_decreased > 0) h ON h.product_id = p.product_id
WHERE h.date IS NULL OR h.date::DATE BETWEEN DATE '2025-09-05' AND DATE '2026-01-15'
GROUP BY ALL
