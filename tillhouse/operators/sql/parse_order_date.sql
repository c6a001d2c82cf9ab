SELECT * EXCLUDE (amount, price, units, order_day) REPLACE (order_day AS order_date) FROM ${typed_rows}
