SELECT product_id, first(mongo_id) OVER lines AS mongo_id, first(original_id) OVER lines AS original_id,
       if(json_exists(doc, '$.category'), left(json_extract_string(doc, '$.category'), 255), '') AS category,
       if(json_exists(doc, '$.name'), left(json_extract_string(doc, '$.name'), 1000), '') AS name,
       numbers[1] AS price,
       if(json_exists(doc, '$.promotion'), left(json_extract_string(doc, '$.promotion'), 1000), '') AS promotion,
       date, numbers[2] AS original_price, numbers[3] AS stock_quantity, numbers[4] AS total_sold
FROM {{exported_objects}} JOIN {{document_product_ids}} USING (line_no) JOIN {{cleaned_values}} USING (line_no)
WHERE stage = 'document'
WINDOW lines AS (PARTITION BY product_id ORDER BY line_no)
QUALIFY lead(line_no) OVER lines IS NULL
