WITH levels AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY date)
              - row_number() OVER (PARTITION BY product_id, stock_quantity = 0 ORDER BY date) AS island
    FROM stock_snapshots
    WHERE stock_quantity IS NOT NULL
), spells AS (
    SELECT product_id, min(date) AS first_day, max(date) AS last_day, count(*) AS snapshots
    FROM levels
    WHERE stock_quantity = 0
    GROUP BY product_id, island
)
SELECT s.*, l.date AS restocked_on, (l.date - first_day)::INT AS days_out
FROM spells s ASOF LEFT JOIN levels l ON l.product_id = s.product_id AND l.date > s.last_day
