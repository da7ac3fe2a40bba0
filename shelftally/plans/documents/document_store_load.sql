WITH observations AS {{strict_observations}}
SELECT * FROM {{document_upsert}}
