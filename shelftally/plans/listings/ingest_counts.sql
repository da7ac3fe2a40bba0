SELECT CASE grouping(slug, page) WHEN 0 THEN 'page' WHEN 1 THEN 'category' ELSE 'total' END AS level, slug, page,
       count(*) AS responses,
       coalesce(sum(listed), 0)::BIGINT AS listed,
       coalesce(sum(loaded), 0)::BIGINT AS variants_loaded,
       coalesce(sum(rejected), 0)::BIGINT AS variants_rejected
FROM {{response_volumes}}
GROUP BY ROLLUP (slug, page)
