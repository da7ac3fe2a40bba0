WITH worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words, row_number() OVER () AS row_id
    FROM documents
), placed AS (
    SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM worded
), phrased AS (
    SELECT row_id, place,
           string_agg(word || ' ', '') OVER (PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS ahead
    FROM placed
), found AS (
    SELECT row_id, count(*) AS n_base, min(place) AS first_word, max(place) AS last_word,
           string_agg(DISTINCT label, ',' ORDER BY label) AS base_labels
    FROM phrased
    JOIN (VALUES ('under the mit license ', 'mit'), ('apache license version 2 ', 'apache-2'), ('cc by nc ', 'cc-by-nc'))
        AS base (phrase, label) ON starts_with(ahead, phrase)
    GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_base, 0) AS n_base, first_word, last_word,
       coalesce(base_labels, '') AS base_labels
FROM worded LEFT JOIN found USING (row_id)
