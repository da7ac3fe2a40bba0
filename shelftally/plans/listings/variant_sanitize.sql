SELECT response_id, product_pos, variant_pos, product_id, observed_at, slug AS category,
       CASE WHEN NOT json_exists(v, '$.name') THEN 'Unknown Product'
            WHEN json_extract(v, '$.name')::VARCHAR IN ('false', '0', '0.0', '-0.0', '""', '[]', '{}') THEN 'Unknown'
            WHEN json_extract(v, '$.name')::VARCHAR = 'true' THEN 'True'
            ELSE coalesce(json_extract_string(v, '$.name'), 'Unknown') END AS name,
       greatest(if(numbers[1].kind = 'ABSENT', amounts[2], amounts[1]), 0) AS price,
       greatest(amounts[2], 0) AS original_price,
       greatest(amounts[4], 0) AS stock_quantity,
       greatest(amounts[3], 0) AS total_sold,
       promotion_joined AS promotion
FROM {{lenient_variants}}
WHERE reason IS NULL
