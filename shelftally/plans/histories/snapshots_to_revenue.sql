WITH moves AS (
    SELECT product_id, date, stock_quantity - lag(stock_quantity) OVER (PARTITION BY product_id ORDER BY date) AS change
    FROM stock_snapshots
    WHERE stock_quantity IS NOT NULL
)
SELECT strftime(moves.date, '%Y-W%U') AS period, category, sum(greatest(change, 0))::BIGINT AS units_in,
       sum(greatest(-change, 0))::BIGINT AS units_out, sum(greatest(-change, 0) * coalesce(price, 0))::BIGINT AS revenue
FROM moves JOIN products USING (product_id)
WHERE change <> 0
GROUP BY ALL
