SELECT row_number() OVER (ORDER BY total_sold DESC, product_id)::INT AS rank, product_id, product_name, total_sold
FROM {{seller_candidates}}
ORDER BY rank
LIMIT 10
