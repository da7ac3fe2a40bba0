SELECT product_id, name AS product_name, stock_quantity,
       CASE WHEN stock_quantity = 0 THEN 'Hết hàng' WHEN stock_quantity <= 10 THEN 'Sắp hết'
            WHEN stock_quantity <= 50 THEN 'Tồn kho thấp' ELSE 'Tồn kho tốt' END AS status,
       price, category
FROM products
ORDER BY stock_quantity NULLS FIRST, product_id
