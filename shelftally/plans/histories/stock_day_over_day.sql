SELECT product_id, date, stock_quantity, stock_quantity - previous AS stock_change,
       if(previous = 0, 0, 100 * stock_change::DOUBLE / previous) AS change_percent,
       (abs(stock_change) + stock_change) // 2 AS stock_increased,
       (abs(stock_change) - stock_change) // 2 AS stock_decreased
FROM (
    SELECT *, lag(stock_quantity) OVER (PARTITION BY product_id ORDER BY date) AS previous
    FROM stock_snapshots
    WHERE stock_quantity IS NOT NULL AND date >= DATE '2026-01-08'
)
