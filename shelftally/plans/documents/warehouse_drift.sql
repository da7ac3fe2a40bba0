WITH sources AS (
    SELECT *, TRY_CAST(regexp_extract(date, '^\d{4}-\d\d-\d\d$') AS DATE) AS document_date
    FROM product_documents
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY mongo_id DESC) = 1
)
SELECT coalesce(d.id, w.id) AS id,
       CASE WHEN w.id IS NULL THEN 'missing'
            WHEN d.id IS NULL THEN 'orphan'
            WHEN document_date IS NOT DISTINCT FROM w.date
                 AND [d.price, d.original_price, d.stock_quantity, d.total_sold]::DOUBLE[]
                     IS NOT DISTINCT FROM [w.price, w.original_price, w.stock_quantity, w.total_sold] THEN 'current'
            ELSE 'stale'
       END AS state,
       document_date, w.date AS warehouse_date, (document_date - w.date)::INT AS days_behind
FROM sources d FULL JOIN warehouse_products w ON w.id = d.id
