SELECT DISTINCT response_id, observed_at::DATE AS date, run_id, slug, page, observed_at,
       strlen(body) AS body_bytes, md5(body) AS body_md5
FROM listing_pages
WHERE status_code = 200
