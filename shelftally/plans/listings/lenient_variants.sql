-- Listed variants with their usable numbers as "amounts", and the reason if the snapshot loader rejects them.
WITH amounts AS (
    SELECT *, list_transform(numbers, lambda n:
        CASE WHEN n.kind = 'DOUBLE' THEN TRY_CAST(trunc(TRY_CAST(n.raw AS DOUBLE)) AS BIGINT)
             WHEN regexp_full_match(n.raw, '[+-]?[0-9]+') THEN TRY_CAST(n.raw AS BIGINT)
        END) AS amounts
    FROM {{listed_variants}}
)
SELECT *,
       CASE WHEN json_type(v) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
            WHEN product_id IS NULL THEN 'bad_id'
            WHEN json_type(v, '$.stockItem') <> 'OBJECT' THEN 'bad_stock'
            WHEN numbers[4].kind <> 'ABSENT' AND amounts[4] IS NULL THEN 'bad_stock'
            WHEN len(list_filter([1, 2, 3],
                lambda i: numbers[i].kind NOT IN ('ABSENT', 'NULL') AND amounts[i] IS NULL)) > 0
                THEN 'bad_number'
       END AS reason
FROM amounts
