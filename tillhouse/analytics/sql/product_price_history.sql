WITH days AS (
    SELECT product_id, order_date, unit_price
    FROM sales_fact WHERE unit_price IS NOT NULL GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY product_id, order_date ORDER BY count(*) DESC, unit_price DESC) = 1
), changes AS (
    SELECT * FROM days
    QUALIFY unit_price IS DISTINCT FROM lag(unit_price) OVER (PARTITION BY product_id ORDER BY order_date)
), versions AS (
    SELECT product_id, (row_number() OVER by_day)::INTEGER AS version, unit_price, order_date AS valid_from,
           lead(order_date) OVER by_day AS valid_to
    FROM changes WINDOW by_day AS (PARTITION BY product_id ORDER BY order_date)
)
SELECT v.*, count(*) AS order_count
FROM versions v JOIN sales_fact f
  ON f.product_id = v.product_id AND f.order_date >= valid_from AND (f.order_date >= valid_to) IS NOT TRUE
WHERE f.unit_price IS NOT NULL
GROUP BY ALL
