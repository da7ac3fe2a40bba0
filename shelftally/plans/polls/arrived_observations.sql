-- Usable observations, and whether a later poll of their product had arrived before them.
SELECT *, observed_at < max(observed_at) OVER (PARTITION BY product_id ORDER BY seq) AS is_late
FROM {{usable_observations}}
