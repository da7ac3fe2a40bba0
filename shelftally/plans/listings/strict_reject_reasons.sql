-- The variants that the strict rules refuse, without their raw JSON, whose layout is free.
WITH judged AS (
    SELECT *, list_transform(numbers, lambda n, i:
        n.kind = 'NULL' OR (n.kind = 'ABSENT' AND i = 3)
        OR (n.kind IN ('BIGINT', 'UBIGINT') AND TRY_CAST(n.raw AS BIGINT) IS NOT NULL)) AS usable
    FROM {{listed_variants}}
)
SELECT response_id, product_pos, variant_pos, slug, product_id,
       CASE WHEN json_type(v) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
            WHEN product_id IS NULL THEN 'bad_id'
            WHEN NOT usable[4] THEN 'bad_stock'
            WHEN NOT list_bool_and(usable) THEN 'bad_number'
            WHEN coalesce(json_type(v, '$.name'), 'ABSENT') NOT IN ('VARCHAR', 'NULL') THEN 'bad_name'
       END AS reason
FROM judged
WHERE reason IS NOT NULL
