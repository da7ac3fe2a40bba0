SELECT line_no, entry_pos, product_id, date, numbers[1] AS stock_increased, numbers[2] AS stock_decreased, note
FROM {{cleaned_values}} JOIN {{document_product_ids}} USING (line_no)
WHERE stage = 'stock_history' AND date IS NOT NULL
