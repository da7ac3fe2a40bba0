WITH document_export AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY _id) AS line_no, to_json(document)::VARCHAR AS doc
    FROM (SELECT * RENAME (mongo_id AS _id) FROM {{document_store_load}}) AS document
), sold AS (
    SELECT product_id, sum(stock_decreased)::BIGINT AS units_out
    FROM {{stock_history_unnest}}
    WHERE date::DATE BETWEEN DATE '2025-09-05' AND DATE '2026-01-25'
    GROUP BY product_id
)
SELECT product_id, mongo_id, category, price, stock_quantity, stock_records, price_records,
       coalesce(units_out, 0) AS units, units * price AS revenue
FROM {{stream_document_migration}} LEFT JOIN sold USING (product_id)
