WITH observations AS (
    SELECT * FROM {{lenient_observations}} WHERE category IN (SELECT slug FROM {{category_slugs}})
), loaded AS MATERIALIZED {{product_upsert}}, prices AS (
    SELECT product_id, count(*) AS records
    FROM {{price_snapshot_upsert}}
    WHERE date BETWEEN '2025-09-05' AND '2026-01-25'
    GROUP BY product_id
), steps AS (
    SELECT product_id, date, stock_quantity - lag(stock_quantity) OVER (PARTITION BY product_id ORDER BY date) AS step
    FROM {{stock_snapshot_upsert}}
    WHERE stock_quantity IS NOT NULL
), moves AS (
    SELECT product_id, sum(greatest(step, 0))::BIGINT AS rises, sum(greatest(-step, 0))::BIGINT AS falls
    FROM steps
    WHERE date BETWEEN '2025-09-05' AND '2026-01-25'
    GROUP BY product_id
)
SELECT product_id, category, price, stock_quantity, status, coalesce(records, 0) AS price_records,
       coalesce(rises, 0) AS units_in, coalesce(falls, 0) AS units_out, coalesce(falls * price, 0) AS revenue
FROM (WITH products AS (FROM loaded) SELECT * FROM {{inventory_status}})
LEFT JOIN prices USING (product_id)
LEFT JOIN moves USING (product_id)
