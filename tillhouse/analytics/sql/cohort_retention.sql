WITH cohorts AS (
    SELECT customer_id, date_trunc('month', min(order_date))::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM sales_fact GROUP BY 1
), months AS (
    SELECT cohort_month, date_diff('month', cohort_month, order_date)::INTEGER AS months_since, cohort_size,
           count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
           coalesce(sum(revenue), 0)::DECIMAL(22, 2) AS cohort_revenue
    FROM sales_fact JOIN cohorts USING (customer_id) GROUP BY 1, 2, 3
)
SELECT *, sum(cohort_revenue) OVER (PARTITION BY cohort_month ORDER BY months_since)::DOUBLE / cohort_size
              AS value_per_customer
FROM months
