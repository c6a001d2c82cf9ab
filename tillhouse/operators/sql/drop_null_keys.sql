SELECT * FROM raw_sales WHERE order_id IS NOT NULL
