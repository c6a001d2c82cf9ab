-- What each partition holds once the snapshots of all load months are compacted.
SELECT year(order_date)::INTEGER AS order_year, month(order_date)::INTEGER AS order_month, count(*) AS row_count,
       count(DISTINCT order_id) AS distinct_orders, sum(revenue)::DECIMAL(22, 2) AS total_revenue,
       count(DISTINCT [date_trunc('month', make_timestamp(epoch_us(processed_timestamp)))]) AS source_snapshots
FROM sales_fact
GROUP BY ALL
