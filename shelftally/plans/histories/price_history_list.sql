SELECT id, product_id, name AS product_name, h.price, h.original_price, h.date
FROM price_history h JOIN products USING (product_id)
WHERE h.date::DATE BETWEEN DATE '2025-09-05' AND DATE '2026-01-15'
ORDER BY h.date DESC, product_id, id
