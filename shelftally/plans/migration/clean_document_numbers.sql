SELECT line_no, numbers[1] AS price, numbers[2] AS original_price,
       numbers[3] AS stock_quantity, numbers[4] AS total_sold
FROM {{cleaned_values}}
WHERE stage = 'document'
