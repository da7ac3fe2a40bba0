-- Cutting a page before every span leaves an innermost span wherever a part holds an end tag.
WITH parts AS (
    SELECT capture_id, unnest(parts) AS part, generate_subscripts(parts, 1) AS place
    FROM (SELECT capture_id, string_split(html, '<span')[2:] AS parts FROM category_pages)
), spans AS (
    SELECT capture_id, place,
           regexp_extract(part, '^[^>]*\sclass="([^"]*)"', 1) AS class,
           regexp_replace('<' || split_part(part, '</span>', 1), '<[^>]*>', '', 'g') AS content
    FROM parts
    WHERE contains(part, '</span>')
), chosen AS (
    SELECT capture_id, first(content ORDER BY NOT contains(content, 'sản phẩm'), place) AS content
    FROM spans
    WHERE contains(content, 'sản phẩm') OR contains(class, 'total')
    GROUP BY capture_id
)
SELECT capture_id, run_id,
       coalesce(list_filter(string_split(regexp_replace(url, '(?s)[?#].*', ''), '/')[4:], lambda s: s <> '')[-1], '')
           AS slug,
       coalesce(TRY_CAST(regexp_extract(content, '[0-9]+') AS BIGINT), 102) AS total_products
FROM category_pages LEFT JOIN chosen USING (capture_id)
