-- Each observation once, if it names a product and has both readings.
SELECT DISTINCT *
FROM observations
WHERE product_id IS NOT NULL AND total_sold IS NOT NULL AND stock_quantity IS NOT NULL
