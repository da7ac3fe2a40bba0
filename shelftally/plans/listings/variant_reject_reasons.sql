-- The rejected variants without their raw JSON, whose layout is free.
SELECT response_id, product_pos, variant_pos, slug, product_id, reason
FROM {{lenient_variants}}
WHERE reason IS NOT NULL
