WITH pages AS (
    SELECT run_id, slug, page, min(observed_at)::DATE AS first_day, max(observed_at)::DATE AS last_day,
           count(*) AS responses, bool_or(verdict = 'accepted') AS is_loaded,
           min(if(bool_or(verdict = 'empty'), page, NULL)) OVER (PARTITION BY run_id, slug) AS end_page
    FROM {{listing_page_gate}}
    GROUP BY run_id, slug, page
)
SELECT run_id, slug, min(first_day) AS first_day, max(last_day) AS last_day, sum(responses)::BIGINT AS responses,
       end_page,
       coalesce(list(page ORDER BY page) FILTER (page >= 1 AND page < coalesce(end_page, 6) AND NOT is_loaded), [])
           AS failed_pages
FROM pages
GROUP BY run_id, slug, end_page
