SELECT region, order_date + back::INTEGER AS order_date, count(DISTINCT customer_id) FILTER (back = 0) AS customers_today,
       count(DISTINCT customer_id) AS customers_30d, count(*) AS orders_30d,
       coalesce(sum(revenue), 0)::DECIMAL(22, 2) AS revenue_30d
FROM (SELECT region, order_date, customer_id, revenue, unnest(range(30)) AS back FROM sales_fact)
GROUP BY 1, 2
HAVING min(back) = 0
