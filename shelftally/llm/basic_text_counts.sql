WITH worded AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines,
           row_number() OVER () AS row_id
    FROM documents
), placed AS (
    SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
), runs AS (
    SELECT row_id, place, word || ' ' || lead(word) OVER in_order || ' ' || lead(word, 2) OVER in_order AS run
    FROM placed
    WINDOW in_order AS (PARTITION BY row_id ORDER BY place)
), repeated AS (
    SELECT row_id, place FROM runs WHERE run IS NOT NULL QUALIFY count(*) OVER (PARTITION BY row_id, run) > 1
), covered AS (
    SELECT row_id, count(DISTINCT covered) AS n
    FROM (SELECT row_id, unnest([place, place + 1, place + 2]) AS covered FROM repeated)
    GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM worded LEFT JOIN covered USING (row_id)
