WITH owners AS (
    SELECT *, sales_history[-1] AS last_sale, stock_history[-1] AS last_stock
    FROM product_documents
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY mongo_id) = 1
), polls AS (
    SELECT o.*, strftime(observed_at, '%Y-%m-%d') AS polled_on, d.mongo_id IS NULL AS is_new,
           last_sale, last_stock,
           row_number() OVER timeline AS place, place = 1 AS opens,
           lag(o.total_sold) OVER timeline AS counter_before,
           lag(o.stock_quantity) OVER (PARTITION BY product_id, observed_at::DATE ORDER BY observed_at, seq)
               AS level_before
    FROM (SELECT DISTINCT * FROM observations) o LEFT JOIN owners d ON d.id = o.product_id
    WHERE product_id IS NOT NULL AND o.total_sold IS NOT NULL AND o.stock_quantity IS NOT NULL
      AND (d.last_observed_at IS NULL OR observed_at > d.last_observed_at)
    WINDOW timeline AS (PARTITION BY product_id ORDER BY observed_at, seq)
), steps AS (
    SELECT *,
           opens AND last_sale.date = polled_on AS amends_sale,
           opens AND last_stock.date = polled_on AS amends_stock,
           total_sold - CASE WHEN NOT opens THEN counter_before
                             WHEN NOT is_new THEN coalesce(last_sale.total_sold, 0) END AS counter_step,
           stock_quantity - if(amends_stock, coalesce(last_stock.stock_quantity, 0), level_before) AS level_step
    FROM polls
), days AS (
    SELECT product_id, polled_on, arg_max(steps, place) AS c,
           sum(greatest(counter_step, 0) + if(amends_sale, coalesce(last_sale.sold_in_date, 0), 0))::BIGINT AS sold,
           sum(greatest(level_step, 0) + if(amends_stock, coalesce(last_stock.stock_increased, 0), 0))::BIGINT AS added,
           sum(greatest(-level_step, 0) + if(amends_stock, coalesce(last_stock.stock_decreased, 0), 0))::BIGINT AS taken
    FROM steps
    GROUP BY product_id, polled_on
), updates AS (
    SELECT product_id, min(polled_on) AS first_day, arg_max(c, polled_on) AS newest,
           list({date: polled_on, total_sold: c.total_sold, sold_in_date: sold} ORDER BY polled_on) AS sales,
           list({date: polled_on, stock_quantity: c.stock_quantity, stock_increased: added, stock_decreased: taken}
                ORDER BY polled_on) AS levels,
           list({date: polled_on, price: c.price, original_price: c.original_price} ORDER BY polled_on) AS prices
    FROM days
    GROUP BY product_id
), written AS (
    SELECT coalesce(d.mongo_id, left(md5(product_id), 24)) AS mongo_id, product_id AS id,
           newest.name, newest.category, newest.stock_quantity, newest.total_sold, newest.price, newest.original_price,
           newest.promotion, newest.description, newest.polled_on AS date,
           list_concat(if(d.sales_history[-1].date = first_day, d.sales_history[:-2], d.sales_history), sales)
               AS sales_history,
           list_concat(if(d.stock_history[-1].date = first_day, d.stock_history[:-2], d.stock_history), levels)
               AS stock_history,
           list_concat(if(d.price_history[-1].date = first_day, d.price_history[:-2], d.price_history), prices)
               AS price_history,
           newest.observed_at AS last_observed_at
    FROM updates LEFT JOIN owners d ON d.id = product_id
)
SELECT * FROM written
UNION ALL BY NAME
SELECT * FROM product_documents ANTI JOIN written USING (mongo_id)
