WITH loads AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month,
           greatest(date_diff('month', order_date, make_timestamp(epoch_us(processed_timestamp))::DATE), 0)::INTEGER
               AS months_late,
           count(*) AS loaded_rows, coalesce(sum(revenue), 0)::DECIMAL(22, 2) AS loaded_revenue
    FROM sales_fact GROUP BY ALL
)
SELECT *, sum(loaded_revenue) OVER (PARTITION BY order_month ORDER BY months_late)::DECIMAL(22, 2) AS revenue_known,
       revenue_known::DOUBLE / nullif(sum(loaded_revenue) OVER (PARTITION BY order_month), 0)::DOUBLE AS share_known
FROM loads
