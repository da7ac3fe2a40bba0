SELECT product_id, product_name AS name, count(*) AS change_count, min(date) AS first_change, max(date) AS last_change
FROM {{named_prices}}
WHERE date::DATE BETWEEN DATE '2025-09-05' AND DATE '2026-01-15'
GROUP BY ALL
ORDER BY change_count DESC, name, product_id
