WITH polls AS (
    SELECT *, category = 'tra-va-ca-phe' AND observed_at >= '2026-01-25' AS is_last FROM observations
), products_1 AS MATERIALIZED (
    WITH observations AS (FROM polls WHERE NOT is_last) SELECT * FROM {{product_upsert}}
), products_2 AS (
    WITH observations AS (FROM polls WHERE is_last), products AS (FROM products_1) SELECT * FROM {{product_upsert}}
), documents_1 AS MATERIALIZED (
    WITH observations AS (FROM polls WHERE NOT is_last) SELECT * FROM {{document_upsert}}
), documents_2 AS MATERIALIZED (
    WITH observations AS (FROM polls WHERE is_last), product_documents AS (FROM documents_1)
    SELECT * FROM {{document_upsert}}
), warehouse_1 AS MATERIALIZED (
    WITH product_documents AS (FROM documents_1) SELECT * FROM {{warehouse_merge}}
), warehouse_2 AS (
    WITH product_documents AS (FROM documents_2), warehouse_products AS (FROM warehouse_1)
    SELECT * FROM {{warehouse_merge}}
), states (run_no, table_name, row_key, content) AS MATERIALIZED (
    SELECT 0, 'products', product_id, to_json(t) FROM products t
    UNION ALL SELECT 1, 'products', product_id, to_json(t) FROM products_1 t
    UNION ALL SELECT 2, 'products', product_id, to_json(t) FROM products_2 t
    UNION ALL SELECT 0, 'product_documents', mongo_id, to_json(t) FROM product_documents t
    UNION ALL SELECT 1, 'product_documents', mongo_id, to_json(t) FROM documents_1 t
    UNION ALL SELECT 2, 'product_documents', mongo_id, to_json(t) FROM documents_2 t
    UNION ALL SELECT 0, 'warehouse_products', id, to_json(t) FROM warehouse_products t
    UNION ALL SELECT 1, 'warehouse_products', id, to_json(t) FROM warehouse_1 t
    UNION ALL SELECT 2, 'warehouse_products', id, to_json(t) FROM warehouse_2 t
)
SELECT a.run_no, a.table_name, a.row_key, if(b.content IS NULL, 'inserted', 'updated') AS action,
       list_sort([name FOR name IN coalesce(json_keys(b.content), [])
                  IF json_extract(a.content, name) IS DISTINCT FROM json_extract(b.content, name)]) AS changed_columns,
       (a.content ->> 'price')::DOUBLE AS price, (a.content ->> 'stock_quantity')::DOUBLE AS stock_quantity
FROM states a
LEFT JOIN states b ON b.run_no = a.run_no - 1 AND b.table_name = a.table_name AND b.row_key = a.row_key
WHERE a.run_no > 0 AND (action = 'inserted' OR len(changed_columns) > 0)
