SELECT p.*, coalesce(s.entries, 0) AS stock_records, coalesce(r.entries, 0) AS price_records
FROM {{product_normalize}} p
LEFT JOIN (SELECT product_id, count(*) AS entries FROM {{stock_history_unnest}} GROUP BY ALL) s USING (product_id)
LEFT JOIN (SELECT product_id, count(*) AS entries FROM {{price_history_unnest}} GROUP BY ALL) r USING (product_id)
