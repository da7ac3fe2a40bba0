WITH slow AS (
    SELECT product_id, count(*) AS transaction_count FROM {{reported_sales}} GROUP BY ALL HAVING count(*) <= 10
), led AS (
    SELECT *, product_id = min(product_id) OVER (PARTITION BY transaction_count) AS leads FROM slow
)
SELECT row_number() OVER (ORDER BY leads DESC, transaction_count, product_id)::INT AS rank,
       product_id, name AS product_name, transaction_count
FROM led JOIN products USING (product_id)
ORDER BY rank
LIMIT 10
