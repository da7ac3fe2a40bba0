WITH exported AS (
    SELECT * EXCLUDE (mongo_id, reason)
    FROM {{exported_documents}}
    WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY mongo_id DESC) = 1
)
SELECT * FROM exported
UNION ALL BY NAME
SELECT * FROM warehouse_products ANTI JOIN exported USING (id)
