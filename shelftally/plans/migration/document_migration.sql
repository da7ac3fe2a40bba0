SELECT (SELECT count(*) FROM document_export) AS total_processed,
       (SELECT count(*) FROM {{exported_objects}}) AS products_migrated,
       (SELECT count(*) FROM {{product_normalize}}) AS products_stored,
       (SELECT count(*) FROM {{stock_history_unnest}}) AS stock_records,
       (SELECT count(*) FROM {{price_history_unnest}}) AS price_records,
       errors, 0::BIGINT AS skipped_duplicates, if(errors = 0, 'SUCCESS', 'PARTIAL') AS status,
       'Migration completed with ' || errors || ' errors and 0 duplicates skipped' AS notes
FROM (SELECT count(*) AS errors FROM {{migration_rejects}})
WHERE EXISTS (FROM document_export)
