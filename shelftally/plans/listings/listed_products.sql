SELECT response_id, product_pos, slug, promotion_last, promotion_joined, description,
       coalesce(json_array_length(item, '$.variants'), 0)::INT AS variant_count
FROM {{listed_items}}
