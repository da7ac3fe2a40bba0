-- Every recorded price with its product's name or a stand-in.
SELECT id, product_id, coalesce(name, 'Product ' || product_id) AS product_name, h.date, h.price, h.original_price
FROM price_history h LEFT JOIN products USING (product_id)
