-- What the standard backfill replays.
SELECT * FROM {{lenient_observations}}
WHERE page <= 3 AND observed_at::DATE BETWEEN DATE '2025-09-05' AND DATE '2025-09-08'
