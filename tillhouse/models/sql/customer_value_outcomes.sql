-- Each known customer's revenue in the quarters before and after the cutoff.
SELECT customer_id,
       coalesce(sum(revenue) FILTER (order_date BETWEEN '2024-07-01' AND '2024-09-30'), 0)::DECIMAL(22, 2)
           AS previous_revenue,
       coalesce(sum(revenue) FILTER (order_date BETWEEN '2024-10-01' AND '2024-12-31'), 0)::DECIMAL(22, 2)
           AS actual_revenue
FROM sales_fact
GROUP BY 1
HAVING min(order_date) < '2024-10-01'
