-- The objects in each document's stock and price history, with the raw date and two raw numbers that they use.
WITH histories AS (
    SELECT line_no, doc, stage, json_extract_string(doc, '$.' || stage) AS content
    FROM (SELECT *, unnest(['stock_history', 'price_history']) AS stage FROM {{exported_objects}})
), elements AS (
    SELECT line_no, stage, json_extract(doc, '$.date') AS document_date,
           unnest(entries) AS e, generate_subscripts(entries, 1)::INT - 1 AS entry_pos
    FROM (SELECT *, json_extract(CASE WHEN json_valid(content) THEN content END, '$[*]') AS entries FROM histories)
)
SELECT line_no, stage, entry_pos,
       if(stage = 'price_history'
           AND coalesce((e -> '$.date')::VARCHAR, 'null') IN ('null', 'false', '0', '0.0', '""', '[]', '{}'),
          document_date, json_extract(e, '$.date')) AS raw_date,
       if(stage = 'price_history',
          [json_extract(e, '$.price'), json_extract(e, '$.original_price')],
          [json_extract(e, if(json_exists(e, '$.stock_increased'), '$.stock_increased', '$.increased')),
           json_extract(e, if(json_exists(e, '$.stock_decreased'), '$.stock_decreased', '$.decreased'))])
               AS raw_numbers,
       if(json_exists(e, '$.note'), left(json_extract_string(e, '$.note'), 1000), '') AS note
FROM elements
WHERE json_type(e) = 'OBJECT'
