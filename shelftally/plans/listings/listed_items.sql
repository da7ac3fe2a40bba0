-- Each listed product of an answered response, with its texts and its JSON.
WITH elements AS (
    SELECT response_id, slug, observed_at, unnest(items) AS item, generate_subscripts(items, 1)::INT - 1 AS product_pos
    FROM (SELECT *, json_extract(listing, '$[*]') AS items FROM {{distinct_responses}} WHERE status_code = 200)
), gifted AS (
    SELECT *, list_transform(json_extract(item, '$.giftItems[*]'), lambda g: json_extract(g, '$.promotionInfo'))
               AS infos
    FROM elements
    WHERE json_type(item) = 'OBJECT'
)
SELECT * EXCLUDE (infos),
       CASE WHEN json_exists(infos[-1], '$.promotionSummary') THEN json_extract_string(infos[-1], '$.promotionSummary')
            ELSE 'Không có khuyến mãi'
       END AS promotion_last,
       coalesce(nullif(list_aggregate(list_transform(
           list_filter(infos, lambda i: len(json_keys(i)) > 0),
           lambda i: if(json_exists(i, '$.promotionSummary'),
               json_extract_string(i, '$.promotionSummary'), 'Khuyến mãi')
       ), 'string_agg', ', '), ''), 'Không có khuyến mãi') AS promotion_joined,
       if(json_exists(item, '$.descriptionJson.introduction'),
          json_extract_string(item, '$.descriptionJson.introduction'), '') AS description
FROM gifted
