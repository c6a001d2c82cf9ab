SELECT order_id, customer_id, product_id, product_name, category, order_day AS order_date, units AS quantity,
       unit_price, amount AS sales_amount, region, source_file,
       TIMESTAMPTZ '2026-01-01 00:00:00+00' AS processed_timestamp,
       year(order_day)::INTEGER AS year, month(order_day)::INTEGER AS month, quarter(order_day)::INTEGER AS quarter,
       booked AS revenue
FROM ${file_orders}
