-- Later polls win, so the tables after a run are those of one load of all runs so far, if each is gated by itself.
WITH pages AS MATERIALIZED (
    SELECT * REPLACE ((run_id, run_no)::VARCHAR AS run_id)
    FROM (SELECT *, 2 + sign(observed_at::DATE - DATE '2026-01-16') AS run_no FROM listing_pages)
), states AS (
    SELECT 0 AS run_no, * FROM products
    UNION ALL BY NAME
    (WITH listing_pages AS (FROM pages WHERE run_no <= 1) SELECT 1 AS run_no, * FROM {{products_after_load}})
    UNION ALL BY NAME
    (WITH listing_pages AS (FROM pages WHERE run_no <= 2) SELECT 2 AS run_no, * FROM {{products_after_load}})
    UNION ALL BY NAME
    (WITH listing_pages AS (FROM pages) SELECT 3 AS run_no, * FROM {{products_after_load}})
), compared AS (
    SELECT *, lag(content) OVER (PARTITION BY product_id ORDER BY run_no) AS earlier
    FROM (
        SELECT *, (category, name, price, original_price, promotion, stock_quantity, total_sold, date, updated_at) AS content
        FROM states
    )
)
SELECT run_no, product_id,
       CASE WHEN earlier IS NULL THEN 'inserted' WHEN earlier IS DISTINCT FROM content THEN 'updated' ELSE 'unchanged' END
           AS action,
       price, stock_quantity, created_at, updated_at, price_days, stock_days
FROM compared
WHERE run_no = 2 + sign(last_day - DATE '2026-01-16')
