SELECT year, month, category, sum(revenue)::DECIMAL(22, 2) AS total_revenue, count(DISTINCT order_id) AS order_count,
       count(DISTINCT customer_id) AS unique_customers, sum(sales_amount)::DOUBLE / count(sales_amount) AS avg_order_value
FROM sales_fact
GROUP BY ALL
