SELECT * FROM {{named_prices}}
WHERE date::DATE BETWEEN DATE '2025-03-01' AND DATE '2025-03-31'
ORDER BY id
LIMIT 5
