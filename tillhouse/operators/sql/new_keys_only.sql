SELECT * FROM ${loadable_orders} WHERE order_id NOT IN (SELECT order_id FROM sales_fact)
