SELECT * EXCLUDE (amount, price, units, order_day, booked)
FROM ${file_orders}
QUALIFY source_file = min(source_file) OVER (PARTITION BY order_id)
