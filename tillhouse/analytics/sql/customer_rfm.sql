SELECT customer_id, days_since_last_order AS recency_days, total_orders AS frequency, lifetime_value AS monetary_value,
       if(lifetime_value > 1000, 'High Value', if(lifetime_value > 500, 'Medium Value', 'Low Value')) AS customer_segment
FROM ${customer_analytics_view}
ORDER BY monetary_value DESC NULLS LAST, customer_id
