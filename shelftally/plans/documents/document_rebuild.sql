WITH histories AS (
    SELECT product_id,
           list({date: date::VARCHAR, total_sold: total_sold, sold_in_date: sold_in_date} ORDER BY date)
               AS sales_history,
           list({date: date::VARCHAR, stock_quantity: stock_quantity, stock_increased: stock_increased,
                 stock_decreased: stock_decreased} ORDER BY date) AS stock_history,
           list({date: date::VARCHAR, price: price, original_price: original_price} ORDER BY date) AS price_history
    FROM {{polled_days}}
    GROUP BY product_id
), newest AS (
    SELECT * FROM {{usable_observations}}
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY observed_at DESC, seq DESC) = 1
)
SELECT product_id AS id, name, category, stock_quantity, total_sold, price, original_price, promotion, description,
       strftime(observed_at, '%Y-%m-%d') AS date, sales_history, stock_history, price_history,
       observed_at AS last_observed_at
FROM newest JOIN histories USING (product_id)
