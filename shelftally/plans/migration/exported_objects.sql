-- The export lines that hold one valid JSON object.
SELECT line_no, doc
FROM (SELECT line_no, CASE WHEN json_valid(doc) THEN doc::JSON END AS doc FROM document_export)
WHERE json_type(doc) = 'OBJECT'
