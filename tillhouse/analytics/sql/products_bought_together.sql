WITH items AS (SELECT DISTINCT customer_id, order_date, product_id FROM sales_fact),
products AS (SELECT product_id, count(*) AS n FROM items GROUP BY 1),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_baskets,
           (SELECT count(DISTINCT (customer_id, order_date)) FROM items) AS baskets
    FROM items a JOIN items b USING (customer_id, order_date) WHERE a.product_id < b.product_id GROUP BY 1, 2
)
SELECT product_a, product_b, pair_baskets, a.n AS a_baskets, b.n AS b_baskets, pair_baskets / a.n AS confidence_a_to_b,
       pair_baskets / b.n AS confidence_b_to_a, pair_baskets * baskets / (a.n * b.n) AS lift
FROM pairs JOIN products a ON a.product_id = product_a JOIN products b ON b.product_id = product_b
WHERE pair_baskets >= 3 AND pair_baskets * 10000 >= baskets
