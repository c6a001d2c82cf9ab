-- Each order as the first file with a loadable row for it offers it.
SELECT * FROM ${loadable_orders} QUALIFY source_file = min(source_file) OVER (PARTITION BY order_id)
