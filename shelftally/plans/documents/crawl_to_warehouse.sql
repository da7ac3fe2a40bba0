WITH observations AS (
    SELECT * FROM {{strict_observations}} WHERE page = 1 AND category IN (SELECT path_slug FROM {{category_slugs}})
), updated AS MATERIALIZED {{document_upsert}}
SELECT * FROM (WITH product_documents AS (FROM updated) SELECT * FROM {{warehouse_merge}})
