-- Both snapshot tables side by side, with the observations merged in.
SELECT product_id, date, price, original_price, p.created_at AS price_created_at,
       stock_quantity, s.created_at AS stock_created_at
FROM {{price_snapshot_upsert}} p FULL JOIN {{stock_snapshot_upsert}} s USING (product_id, date)
