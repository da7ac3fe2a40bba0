-- Every document in the warehouse's form, with the reason if the warehouse can't take it.
WITH projected AS (
    SELECT mongo_id, id, replace(name, '''', ' ') AS name, stock_quantity::DOUBLE AS stock_quantity,
           total_sold::DOUBLE AS total_sold, price::DOUBLE AS price, original_price::DOUBLE AS original_price,
           replace(promotion, '''', ' ') AS promotion, replace(description, '''', ' ') AS description,
           TRY_CAST(regexp_extract(date, '^\d{4}-\d\d-\d\d$') AS DATE) AS date,
           list_transform(coalesce(sales_history, []), lambda e: {
               date: TRY_CAST(regexp_extract(e.date, '^\d{4}-\d\d-\d\d$') AS DATE),
               sold_in_date: e.sold_in_date::DOUBLE}) AS sales_history,
           list_transform(coalesce(stock_history, []), lambda e: {
               date: TRY_CAST(regexp_extract(e.date, '^\d{4}-\d\d-\d\d$') AS DATE),
               stock_increased: e.stock_increased::DOUBLE,
               stock_decreased: e.stock_decreased::DOUBLE}) AS stock_history,
           list_transform(coalesce(price_history, []), lambda e: {
               date: TRY_CAST(regexp_extract(e.date, '^\d{4}-\d\d-\d\d$') AS DATE),
               price: e.price::DOUBLE, original_price: e.original_price::DOUBLE}) AS price_history
    FROM product_documents
)
SELECT *,
       CASE WHEN id IS NULL THEN 'missing_id'
            WHEN stock_quantity + total_sold + price + original_price IS NULL THEN 'missing_number'
            WHEN date IS NULL THEN 'invalid_date'
            WHEN len(list_filter(sales_history, lambda e: e.date IS NULL OR e.sold_in_date IS NULL)) > 0
                THEN 'invalid_sales_history'
            WHEN len(list_filter(stock_history,
                lambda e: e.date IS NULL OR e.stock_increased + e.stock_decreased IS NULL)) > 0
                THEN 'invalid_stock_history'
            WHEN len(list_filter(price_history, lambda e: e.date IS NULL OR e.price + e.original_price IS NULL)) > 0
                THEN 'invalid_price_history'
       END AS reason
FROM projected
