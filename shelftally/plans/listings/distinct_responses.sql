-- Each response once, with its body as JSON if it is valid, and the listing within it.
SELECT *, json_extract(answer, '$.data.listingProductsBySlug.data') AS listing
FROM (SELECT DISTINCT * EXCLUDE (body), CASE WHEN json_valid(body) THEN body::JSON END AS answer FROM listing_pages)
