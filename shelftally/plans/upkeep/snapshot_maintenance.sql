WITH observations AS {{backfilled_observations}},
repaired_products AS (
    SELECT * REPLACE (coalesce(updated_at, TIMESTAMP '2026-01-16') AS updated_at) FROM products
), repaired_prices AS (
    SELECT * REPLACE (coalesce(created_at, TIMESTAMP '2026-01-16') AS created_at) FROM price_snapshots
), repaired_levels AS (
    SELECT * REPLACE (coalesce(created_at, TIMESTAMP '2026-01-16') AS created_at) FROM stock_snapshots
), final_products AS (
    WITH products AS (FROM repaired_products) SELECT * FROM {{product_upsert}}
), final_prices AS (
    WITH price_snapshots AS (FROM repaired_prices) SELECT * FROM {{price_snapshot_upsert}}
), final_levels AS (
    WITH stock_snapshots AS (FROM repaired_levels) SELECT * FROM {{stock_snapshot_upsert}}
), verdicts AS (
    WITH products AS (FROM final_products), stock_snapshots AS (FROM final_levels) SELECT * FROM {{stock_consistency}}
), changes AS (
    WITH stock_snapshots AS (FROM final_levels)
    SELECT product_id, sum(stock_change)::BIGINT AS net_change FROM {{stock_day_over_day}} GROUP BY ALL
)
SELECT product_id, current_stock, coalesce(l.days, 0) AS stock_days, coalesce(p.days, 0) AS price_days,
       coalesce(l.total, 0)::BIGINT AS stock_total, net_change, consistent
FROM verdicts
LEFT JOIN changes USING (product_id)
LEFT JOIN (SELECT product_id, count(*) AS days, sum(stock_quantity) AS total FROM final_levels GROUP BY ALL) l
    USING (product_id)
LEFT JOIN (SELECT product_id, count(*) AS days FROM final_prices GROUP BY ALL) p USING (product_id)
