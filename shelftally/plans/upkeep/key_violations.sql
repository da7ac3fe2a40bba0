SELECT table_name, product_id, date, count(*) AS row_count
FROM (
    SELECT 'stock_history' AS table_name, product_id, date::DATE AS date FROM stock_history
    UNION ALL SELECT 'price_history', product_id, date::DATE FROM price_history
    UNION ALL SELECT 'product_documents', id, NULL FROM product_documents WHERE id IS NOT NULL
)
GROUP BY ALL
HAVING count(*) > 1
