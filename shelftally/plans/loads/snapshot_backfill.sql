WITH observations AS {{backfilled_observations}}
SELECT * FROM {{merged_snapshots}}
