SELECT * EXCLUDE (amount, price, units, order_day) FROM ${typed_rows} WHERE amount > 0
