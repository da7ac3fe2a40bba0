WITH arrived AS MATERIALIZED {{arrived_observations}}
SELECT * FROM (WITH observations AS (FROM arrived WHERE NOT is_late) SELECT * FROM {{polled_days}})
