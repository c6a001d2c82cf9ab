SELECT region, count(*) AS total_orders, sum(revenue)::DECIMAL(22, 2) AS total_revenue,
       sum(sales_amount)::DOUBLE / count(sales_amount) AS avg_order_value, count(DISTINCT customer_id) AS unique_customers
FROM sales_fact
GROUP BY 1
ORDER BY total_revenue DESC NULLS LAST, region NULLS LAST
