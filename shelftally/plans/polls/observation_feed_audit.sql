SELECT o.observed_at::DATE AS date, count(*) AS delivered, count(*) - count(DISTINCT seq) AS repeats,
       count(DISTINCT seq) FILTER (is_late IS NULL) AS unusable,
       count(DISTINCT seq) FILTER (is_late) AS late,
       count(DISTINCT seq) FILTER (NOT is_late) AS applied,
       count(DISTINCT o.product_id) FILTER (is_late) AS late_products
FROM observations o LEFT JOIN {{arrived_observations}} USING (seq)
GROUP BY ALL
