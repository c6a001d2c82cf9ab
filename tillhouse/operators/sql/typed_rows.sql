-- Every raw row beside the values that its text is read as.
SELECT *,
       CASE WHEN regexp_full_match(sales_amount, '(?i) *([+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)|nan) *')
            THEN trim(sales_amount)::DOUBLE END AS amount,
       CASE WHEN regexp_full_match(unit_price, '(?i) *([+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)|nan) *')
            THEN trim(unit_price)::DOUBLE END AS price,
       CASE WHEN regexp_full_match(quantity, ' *[+-]?\d+(\.\d*)? *')
            THEN try_cast(split_part(trim(quantity), '.', 1) AS INTEGER) END AS units,
       CASE WHEN regexp_full_match(order_date, '\d{4}-\d\d-\d\d') AND order_date >= '0001'
            THEN try_cast(order_date AS DATE) END AS order_day
FROM raw_sales
