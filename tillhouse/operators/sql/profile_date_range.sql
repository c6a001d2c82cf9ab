SELECT source_file, min(order_date) AS min_order_date, max(order_date) AS max_order_date FROM raw_sales GROUP BY 1
