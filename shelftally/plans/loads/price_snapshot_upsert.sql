SELECT product_id, date, price, original_price, created_at
FROM (
    SELECT * FROM price_snapshots
    UNION ALL BY NAME
    SELECT product_id, observed_at::DATE AS date, price, original_price, observed_at AS created_at, seq
    FROM observations
    WHERE product_id IS NOT NULL
)
QUALIFY row_number() OVER (PARTITION BY product_id, date ORDER BY created_at DESC NULLS LAST, seq DESC NULLS LAST) = 1
