WITH judged AS (
    SELECT response_id, run_id, slug, page, observed_at,
           CASE WHEN page NOT BETWEEN 1 AND 5 THEN 'out_of_range'
                WHEN status_code IS DISTINCT FROM 200 THEN 'http_error'
                WHEN json_type(answer) IS DISTINCT FROM 'OBJECT' THEN 'unparsable'
                WHEN json_exists(answer, '$.errors') THEN 'api_error'
                WHEN coalesce(json_array_length(listing), 0) = 0 THEN 'empty'
           END AS failure
    FROM {{distinct_responses}}
)
SELECT * EXCLUDE (failure),
       CASE WHEN failure IS NOT NULL THEN failure
            WHEN page > min(page) FILTER (failure = 'empty') OVER (PARTITION BY run_id, slug) THEN 'after_end'
            ELSE 'accepted'
       END AS verdict
FROM judged
