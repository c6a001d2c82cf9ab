SELECT source_file, order_id, coalesce(array_to_string(violations, '; '), '') AS violations FROM ${checked_orders}
