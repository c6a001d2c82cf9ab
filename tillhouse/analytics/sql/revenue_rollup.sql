SELECT time_level, period_start, grouping(category) = 0 AS by_category, category, grouping(region) = 0 AS by_region,
       region, count(*) AS total_orders, sum(revenue)::DECIMAL(22, 2) AS total_revenue,
       count(DISTINCT customer_id) AS unique_customers
FROM (
    SELECT *, unnest(['all', 'year', 'quarter', 'month']) AS time_level,
           unnest([NULL, date_trunc('year', order_date), date_trunc('quarter', order_date),
                   date_trunc('month', order_date)])::DATE AS period_start
    FROM sales_fact
)
GROUP BY time_level, period_start, CUBE (category, region)
