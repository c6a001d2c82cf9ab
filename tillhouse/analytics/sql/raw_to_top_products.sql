SELECT product_name, category, count(*) AS order_count, sum(revenue)::DECIMAL(22, 2) AS total_revenue,
       sum(sales_amount)::DOUBLE / count(sales_amount) AS avg_order_value
FROM (SELECT * FROM ${checked_orders} QUALIFY source_file = min(source_file) OVER (PARTITION BY order_id))
WHERE len(violations) = 0
GROUP BY ALL
ORDER BY total_revenue DESC NULLS LAST, product_name NULLS LAST, category NULLS LAST
LIMIT 10
