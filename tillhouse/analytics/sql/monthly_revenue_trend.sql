SELECT year, month, sum(revenue)::DECIMAL(22, 2) AS monthly_revenue, count(DISTINCT customer_id) AS unique_customers,
       count(*) AS total_orders
FROM sales_fact
GROUP BY ALL
ORDER BY year DESC NULLS LAST, month DESC NULLS LAST
