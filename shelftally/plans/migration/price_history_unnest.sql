SELECT line_no, entry_pos, product_id, date, numbers[1] AS price, numbers[2] AS original_price, note
FROM {{cleaned_values}} JOIN {{document_product_ids}} USING (line_no)
WHERE stage = 'price_history' AND date IS NOT NULL
