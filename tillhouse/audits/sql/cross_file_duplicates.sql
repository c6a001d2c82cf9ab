SELECT order_id, count(DISTINCT source_file) AS file_count, count(*) AS row_count, min(source_file) AS first_file,
       max(source_file) AS last_file,
       count(DISTINCT [customer_id, product_id, product_name, category, order_date, quantity, unit_price,
                       sales_amount, region]) AS variants,
       variants > 1 AS conflicting
FROM raw_sales
WHERE order_id IS NOT NULL
GROUP BY 1
HAVING file_count > 1
