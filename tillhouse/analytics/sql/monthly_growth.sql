WITH months AS (
    SELECT category, date_trunc('month', order_date)::DATE AS order_month,
           coalesce(sum(revenue), 0)::DECIMAL(22, 2) AS revenue
    FROM sales_fact GROUP BY ALL
)
SELECT m.category, m.order_month, m.revenue AS monthly_revenue, p.revenue AS previous_month_revenue,
       y.revenue AS previous_year_revenue,
       CASE WHEN p.revenue > 0 THEN m.revenue::DOUBLE / p.revenue::DOUBLE END AS month_ratio,
       CASE WHEN y.revenue > 0 THEN m.revenue::DOUBLE / y.revenue::DOUBLE END AS year_ratio,
       sum(m.revenue) OVER (PARTITION BY m.category, year(m.order_month) ORDER BY m.order_month)::DECIMAL(22, 2)
           AS year_to_date
FROM months m
LEFT JOIN months p ON p.category IS NOT DISTINCT FROM m.category AND p.order_month = m.order_month - INTERVAL 1 MONTH
LEFT JOIN months y ON y.category IS NOT DISTINCT FROM m.category AND y.order_month = m.order_month - INTERVAL 12 MONTH
