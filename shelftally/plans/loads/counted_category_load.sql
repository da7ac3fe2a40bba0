WITH captures AS (
    SELECT a.run_id, slug, last(total_products ORDER BY captured_at, capture_id) AS advertised
    FROM {{advertised_counts}} a JOIN category_pages USING (capture_id)
    GROUP BY ALL
), loads AS (
    SELECT run_id, slug, count(DISTINCT page) AS pages, sum(loaded) AS loaded, sum(rejected) AS rejected
    FROM {{response_volumes}}
    WHERE page <= 3
    GROUP BY ALL
), finds AS (
    SELECT run_id, category AS slug, count(DISTINCT product_id) AS found
    FROM {{lenient_observations}} ANTI JOIN products USING (product_id)
    WHERE page <= 3
    GROUP BY ALL
)
SELECT run_id, slug, advertised, coalesce(pages, 0) AS pages_loaded, coalesce(loaded, 0)::BIGINT AS variants_loaded,
       coalesce(rejected, 0)::BIGINT AS variants_rejected, coalesce(found, 0) AS new_products
FROM captures LEFT JOIN loads USING (run_id, slug) LEFT JOIN finds USING (run_id, slug)
