SELECT * EXCLUDE (amount, price, units, order_day) REPLACE (units AS quantity, amount AS sales_amount)
FROM ${typed_rows}
