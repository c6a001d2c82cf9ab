SELECT * EXCLUDE (source_file) FROM ${first_offers} WHERE order_id NOT IN (SELECT order_id FROM sales_fact)
