SELECT line_no, stage, entry_pos, product_id, form || '_date' AS reason
FROM {{cleaned_values}} JOIN {{document_product_ids}} USING (line_no)
WHERE stage <> 'document' AND date IS NULL
UNION ALL
SELECT line_no, 'document', NULL, NULL, 'not_object'
FROM document_export ANTI JOIN {{exported_objects}} USING (line_no)
