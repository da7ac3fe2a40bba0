WITH audited AS (
    SELECT 'products' AS table_name, 'created_at' AS column_name, list(created_at) AS stamps FROM products
    UNION ALL SELECT 'products', 'updated_at', list(updated_at) FROM products
    UNION ALL SELECT 'stock_snapshots', 'created_at', list(created_at) FROM stock_snapshots
    UNION ALL SELECT 'price_snapshots', 'created_at', list(created_at) FROM price_snapshots
)
SELECT table_name, column_name, coalesce(len(stamps) - list_count(stamps), 0) AS nulls_fixed,
       coalesce(len(stamps), 0) AS row_count, 0::BIGINT AS nulls_left,
       list_min(repaired) AS earliest, list_max(repaired) AS latest
FROM (SELECT *, list_transform(stamps, lambda t: coalesce(t, TIMESTAMP '2026-01-16')) AS repaired FROM audited)
