SELECT count(*) AS total_products, coalesce(sum(stock_quantity), 0)::BIGINT AS total_stock,
       count(*) FILTER (status = 'Hết hàng') AS out_of_stock,
       count(*) FILTER (status IN ('Sắp hết', 'Tồn kho thấp')) AS low_stock,
       count(*) FILTER (status = 'Tồn kho tốt') AS good_stock
FROM {{inventory_status}}
