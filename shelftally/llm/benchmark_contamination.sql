WITH texts AS (
    SELECT doc_id, item_id, is_item, row_number() OVER () AS row_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text, false AS is_item FROM documents
          UNION ALL BY NAME SELECT item_id, text, true AS is_item FROM benchmark)
), placed AS (
    SELECT row_id, item_id, is_item, len(words) AS n_words, unnest(words) AS word,
           generate_subscripts(words, 1) - 1 AS place
    FROM texts
), ahead AS (
    SELECT *, list(word) OVER (PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM placed
), windows AS (
    SELECT DISTINCT item_id, array_to_string(words, ' ') AS phrase, len(words) AS size
    FROM ahead
    WHERE is_item AND len(words) = least(n_words, 10)
), phrases AS (
    SELECT row_id, place, array_to_string(words[:size], ' ') AS phrase
    FROM ahead JOIN (SELECT DISTINCT size FROM windows) ON size <= len(words)
    WHERE NOT is_item
), hits AS (
    SELECT row_id, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (SELECT row_id, item_id::VARCHAR AS item, unnest(range(place, place + size)) AS hit
          FROM phrases JOIN windows USING (phrase))
    GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (row_id)
WHERE NOT is_item
