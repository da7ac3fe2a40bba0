-- The whole product rows after the nightly load, with their numbers of snapshot days and their last day polled.
SELECT l.*, polled.last_day
FROM {{daily_snapshot_load}} l
LEFT JOIN (
    SELECT product_id, max(observed_at)::DATE AS last_day
    FROM {{lenient_observations}}
    WHERE category IN (SELECT slug FROM {{category_slugs}})
    GROUP BY product_id
) polled USING (product_id)
