SELECT product_id, observed_at::DATE AS date, price, original_price
FROM observations
WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id, observed_at::DATE ORDER BY observed_at DESC, seq DESC) = 1
