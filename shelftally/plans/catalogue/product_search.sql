SELECT product_id, name, category, price, stock_quantity, promotion, date
FROM products
WHERE contains(strip_accents(lower(name)), 'banh')
ORDER BY name, product_id
