-- Each known region's revenue on the 28 days from the cutoff, and on their weekday in the week before it.
WITH days AS (
    SELECT region, unnest(range(28))::INTEGER AS ahead FROM sales_fact WHERE order_date < '2024-10-01' GROUP BY 1
)
SELECT days.region, DATE '2024-10-01' + ahead AS forecast_date,
       coalesce(sum(revenue) FILTER (order_date = DATE '2024-10-01' + ahead), 0)::DECIMAL(22, 2) AS actual_revenue,
       coalesce(sum(revenue) FILTER (order_date = DATE '2024-09-24' + ahead % 7), 0)::DECIMAL(22, 2)
           AS last_week_revenue
FROM days JOIN sales_fact ON sales_fact.region IS NOT DISTINCT FROM days.region
GROUP BY 1, 2
