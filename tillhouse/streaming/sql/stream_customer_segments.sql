WITH running AS (
    SELECT *, coalesce(processed_timestamp, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS loaded_at,
           sum(revenue) OVER (PARTITION BY customer_id ORDER BY loaded_at) AS so_far
    FROM sales_fact
)
SELECT customer_id, count(*) AS frequency, max(order_date) AS last_order_date,
       coalesce(sum(revenue), 0)::DECIMAL(22, 2) AS monetary_value,
       if(monetary_value > 1000, 'High Value', if(monetary_value > 500, 'Medium Value', 'Low Value')) AS customer_segment,
       min(loaded_at) FILTER (so_far > 500) AS passed_500_at, min(loaded_at) FILTER (so_far > 1000) AS passed_1000_at
FROM running
GROUP BY 1
