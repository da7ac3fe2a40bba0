WITH observations AS (
    SELECT * FROM {{lenient_observations}} WHERE category IN (SELECT slug FROM {{category_slugs}})
)
SELECT * FROM {{merged_snapshots}}
