WITH yearly AS (
    SELECT customer_id, year(order_date) AS y, coalesce(sum(revenue), 0) AS value,
           if(value > 1000, 'High Value', if(value > 500, 'Medium Value', 'Low Value')) AS segment
    FROM sales_fact GROUP BY 1, 2
)
SELECT coalesce(a.y, b.y - 1)::INTEGER AS from_year, coalesce(a.segment, 'Inactive') AS from_segment,
       coalesce(b.segment, 'Inactive') AS to_segment, count(*) AS customers,
       coalesce(sum(a.value), 0)::DECIMAL(22, 2) AS from_revenue, coalesce(sum(b.value), 0)::DECIMAL(22, 2) AS to_revenue
FROM yearly a FULL JOIN yearly b ON a.customer_id = b.customer_id AND b.y = a.y + 1
WHERE from_year IN (SELECT y FROM yearly) AND from_year + 1 IN (SELECT y FROM yearly)
GROUP BY ALL
