SELECT customer_id, count(*) AS total_orders, sum(revenue)::DECIMAL(22, 2) AS lifetime_value,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM ${first_offers}
GROUP BY 1
