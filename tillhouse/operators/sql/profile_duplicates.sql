SELECT source_file, count(*) - count(DISTINCT order_id) - bool_or(order_id IS NULL)::BIGINT AS duplicate_orders
FROM raw_sales
GROUP BY 1
