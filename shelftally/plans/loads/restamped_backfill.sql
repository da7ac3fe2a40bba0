WITH replayed AS (
    SELECT product_id, DATE '2025-09-05' AS date, price, original_price, stock_quantity, observed_at AS created_at, seq
    FROM {{backfilled_observations}}
), prices AS (
    SELECT DISTINCT ON (product_id, date) * FROM (FROM price_snapshots UNION ALL BY NAME FROM replayed)
    ORDER BY created_at DESC NULLS LAST, seq DESC NULLS LAST
), levels AS (
    SELECT DISTINCT ON (product_id, date) * FROM (FROM stock_snapshots UNION ALL BY NAME FROM replayed)
    ORDER BY created_at DESC NULLS LAST, seq DESC NULLS LAST
)
SELECT product_id, date, p.price, p.original_price, p.created_at AS price_created_at,
       s.stock_quantity, s.created_at AS stock_created_at
FROM prices p FULL JOIN levels s USING (product_id, date)
