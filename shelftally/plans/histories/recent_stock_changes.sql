SELECT row_number() OVER (ORDER BY h.date DESC, product_id, id)::INT AS rank,
       id, product_id, name AS product_name, h.date, stock_increased, stock_decreased
FROM stock_history h JOIN products USING (product_id)
WHERE stock_increased > 0 OR stock_decreased > 0
ORDER BY rank
LIMIT 20
