SELECT *, year(order_date)::INTEGER AS year, month(order_date)::INTEGER AS month, quarter(order_date)::INTEGER AS quarter
FROM ${parse_order_date}
