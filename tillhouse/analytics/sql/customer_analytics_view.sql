SELECT customer_id, count(*) AS total_orders, sum(revenue)::DECIMAL(22, 2) AS lifetime_value,
       sum(sales_amount)::DOUBLE / count(sales_amount) AS avg_order_value, max(order_date) AS last_order_date,
       (DATE '2025-01-01' - max(order_date))::INTEGER AS days_since_last_order
FROM sales_fact
GROUP BY 1
