-- What each accepted response holds.
SELECT g.response_id, g.run_id, g.slug, g.page, json_array_length(r.listing) AS listed,
       coalesce(v.loaded, 0) AS loaded, coalesce(v.rejected, 0) AS rejected
FROM {{listing_page_gate}} g
JOIN {{distinct_responses}} r USING (response_id)
LEFT JOIN (
    SELECT response_id, count(*) - count(reason) AS loaded, count(reason) AS rejected
    FROM {{lenient_variants}}
    GROUP BY response_id
) v USING (response_id)
WHERE verdict = 'accepted'
