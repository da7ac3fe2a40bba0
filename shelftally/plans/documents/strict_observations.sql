-- The valid variants of accepted responses as a feed: "seq" follows their place in the responses.
SELECT v.*, g.page, row_number() OVER (ORDER BY response_id, product_pos, variant_pos) AS seq
FROM {{variant_flatten}} v JOIN {{listing_page_gate}} g USING (response_id)
WHERE verdict = 'accepted'
