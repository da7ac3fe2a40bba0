-- What the three staleness checks see, without the digest of it.
WITH seen AS (
    SELECT unnest([1, 2]) AS check_no, count(*) AS product_rows, max(updated_at) AS product_latest FROM products
    UNION ALL
    SELECT 3, count(*), max(updated_at) FROM {{product_upsert}}
)
SELECT *, (SELECT count(*) FROM stock_history) AS stock_rows, (SELECT max(date) FROM stock_history) AS stock_latest,
       (product_rows, product_latest)
           IS DISTINCT FROM lag((product_rows, product_latest)) OVER (ORDER BY check_no) AS changed
FROM seen
