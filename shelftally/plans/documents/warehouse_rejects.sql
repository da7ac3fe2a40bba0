SELECT mongo_id, id, reason FROM {{exported_documents}} WHERE reason IS NOT NULL
