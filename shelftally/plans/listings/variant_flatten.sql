SELECT response_id, product_pos, variant_pos, product_id, observed_at, slug AS category,
       json_extract_string(v, '$.name') AS name,
       TRY_CAST(numbers[1].raw AS BIGINT) AS price,
       TRY_CAST(numbers[2].raw AS BIGINT) AS original_price,
       TRY_CAST(numbers[4].raw AS BIGINT) AS stock_quantity,
       if(numbers[3].kind = 'ABSENT', 0, TRY_CAST(numbers[3].raw AS BIGINT)) AS total_sold,
       promotion_last AS promotion, description
FROM {{listed_variants}}
WHERE product_id IS NOT NULL
  AND json_type(v, '$.name') IN ('VARCHAR', 'NULL')
  AND list_bool_and(list_transform(numbers, lambda n, i:
          n.kind = 'NULL' OR (n.kind = 'ABSENT' AND i = 3)
          OR (n.kind IN ('BIGINT', 'UBIGINT') AND TRY_CAST(n.raw AS BIGINT) IS NOT NULL)))
