SELECT 'category_urls' AS table_name, count(*) AS row_count FROM category_urls
UNION ALL SELECT 'category_pages', count(*) FROM category_pages
UNION ALL SELECT 'listing_pages', count(*) FROM listing_pages
UNION ALL SELECT 'observations', count(*) FROM observations
UNION ALL SELECT 'document_export', count(*) FROM document_export
UNION ALL SELECT 'product_documents', count(*) FROM product_documents
UNION ALL SELECT 'warehouse_products', count(*) FROM warehouse_products
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'stock_history', count(*) FROM stock_history
UNION ALL SELECT 'price_history', count(*) FROM price_history
UNION ALL SELECT 'stock_snapshots', count(*) FROM stock_snapshots
UNION ALL SELECT 'price_snapshots', count(*) FROM price_snapshots
