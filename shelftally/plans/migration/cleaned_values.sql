-- The cleaned date and numbers of every document, as the stage 'document', and of every history entry.
WITH raw AS (
    SELECT line_no, 'document' AS stage, json_extract(doc, '$.date') AS raw_date,
           json_extract(doc, ['$.price', '$.original_price', '$.stock_quantity', '$.total_sold']) AS raw_numbers
    FROM {{exported_objects}}
    UNION ALL BY NAME
    SELECT * FROM {{history_entries}}
), parsed AS (
    SELECT *, json_extract_string(raw_date, '$') AS spelled, json_extract_string(raw_date, '$."$date"') AS native,
           CASE WHEN regexp_full_match(spelled, '\d{4}-\d\d?-\d\d?( \d\d?:\d\d?:\d\d?)?')
                    THEN try_strptime(spelled, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d'])
                WHEN regexp_full_match(native, '\d{4}-\d\d-\d\dT[0-9:.]+Z')
                    THEN try_strptime(native, ['%Y-%m-%dT%H:%M:%S.%fZ', '%Y-%m-%dT%H:%M:%SZ', '%Y-%m-%dT%H:%MZ'])
           END AS date,
           list_transform(raw_numbers, lambda n: CASE json_type(n)
               WHEN 'BOOLEAN' THEN if(n::VARCHAR = 'true', 1, 0)
               WHEN 'DOUBLE' THEN TRY_CAST(n::VARCHAR AS DOUBLE)
               WHEN 'VARCHAR' THEN TRY_CAST(regexp_extract(
                   regexp_replace(replace(json_extract_string(n, '$'), ',', '.'), '[\s\v\x85\pZVNDUS$€¥₫]', '', 'g'),
                   '-?[0-9]+(\.[0-9]+)?') AS DOUBLE)
           END) AS reals
    FROM raw
)
SELECT line_no, stage, entry_pos, note, date,
       CASE WHEN spelled IS NULL THEN 'missing'
            WHEN date IS NULL THEN 'invalid'
            WHEN native IS NOT NULL THEN 'native'
            WHEN contains(spelled, ' ') THEN 'datetime'
            ELSE 'date'
       END AS form,
       list_transform(raw_numbers, lambda n, i: least(greatest(
           if(json_type(n) IN ('BIGINT', 'UBIGINT'), TRY_CAST(n::VARCHAR AS HUGEINT),
              round_even(least(greatest(reals[i], 0), 1e19), 0)::HUGEINT),
           0), 9223372036854775807)::BIGINT) AS numbers
FROM parsed
