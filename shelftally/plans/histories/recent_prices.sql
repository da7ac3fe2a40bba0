SELECT scope, id, rank::INT AS rank, product_id, product_name, date, price, original_price
FROM (
    SELECT 'overall' AS scope, row_number() OVER (ORDER BY date DESC, product_id, id) AS rank, * FROM {{named_prices}}
    UNION ALL
    SELECT 'product', row_number() OVER (PARTITION BY product_id ORDER BY date DESC, id), * FROM {{named_prices}}
)
WHERE rank <= 20
