-- Each element of a listed product's variants, with the JSON type and text of its four numbers:
-- selling price, list price, order counter and stock.
WITH elements AS (
    SELECT * EXCLUDE (item, elements), unnest(elements) AS v, generate_subscripts(elements, 1)::INT - 1 AS variant_pos
    FROM (SELECT *, json_extract(item, '$.variants[*]') AS elements FROM {{listed_items}})
)
SELECT *,
       CASE WHEN json_type(v, '$.id') IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN json_extract_string(v, '$.id') END
           AS product_id,
       list_transform(['$.discountPrice', '$.originalPrice', '$.orderedCounter', '$.stockItem.quantity'],
                      lambda p: {kind: coalesce(json_type(v, p), 'ABSENT'), raw: json_extract_string(v, p)}) AS numbers
FROM elements
