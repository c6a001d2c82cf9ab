-- Each customer's history before the cutoff, and whether they ordered in the quarter after it.
SELECT customer_id, (DATE '2024-10-01' - max(order_date) FILTER (order_date < '2024-10-01'))::INTEGER AS recency_days,
       count(*) FILTER (order_date < '2024-10-01') AS frequency,
       bool_or(order_date BETWEEN '2024-10-01' AND '2024-12-31') AS bought_again
FROM sales_fact
GROUP BY 1
HAVING frequency > 0
