WITH sources AS (
    SELECT line_no,
           CASE WHEN json_type(doc, '$._id') = 'VARCHAR' THEN json_extract_string(doc, '$._id')
                WHEN json_type(doc, '$._id."$oid"') = 'VARCHAR' THEN json_extract_string(doc, '$._id."$oid"')
                ELSE ''
           END AS mongo_id,
           json_extract_string(list_filter(json_extract(doc, ['$.id', '$.product_id']),
               lambda v: v::VARCHAR NOT IN ('null', 'false', '0', '0.0', '""', '[]', '{}'))[1], '$') AS source_id,
           list_aggregate(list_transform(['$.name', '$.category', '$.price'], lambda p:
               if(json_exists(doc, p), coalesce(json_extract_string(doc, p), 'None'), if(p = '$.price', '0', ''))
           ), 'string_agg', '') AS content
    FROM {{exported_objects}}
)
SELECT line_no, mongo_id, left(source_id, 255) AS original_id,
       left(if(source_id IS NULL OR regexp_full_match(lower(source_id), '[\s\v\x85\pZ]*|none|null'),
               'product_' || left(md5(content), 8),
               left(regexp_replace(source_id, '[^\pL\pN_.-]', '_', 'g'), 200)) || '_' || mongo_id, 255) AS product_id
FROM sources
