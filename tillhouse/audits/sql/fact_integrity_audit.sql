WITH checked AS (
    SELECT order_id, revenue,
           count(*) OVER (PARTITION BY order_id) > 1 AS primary_key,
           quantity <= 0 AS positive_quantity,
           sales_amount <= 0 AS positive_amount,
           revenue IS DISTINCT FROM sales_amount::DECIMAL(25, 2) * quantity AS revenue_formula,
           [year, month, quarter] IS DISTINCT FROM [year(order_date), month(order_date), quarter(order_date)] AS calendar,
           sales_amount <> unit_price::DECIMAL(25, 2) * quantity AS amount_matches_price
    FROM sales_fact
), rules AS (
    SELECT unnest(['primary_key', 'positive_quantity', 'positive_amount', 'revenue_formula', 'calendar',
                   'amount_matches_price']) AS rule
)
SELECT rule, count(order_id) AS violating_rows, count(DISTINCT order_id) AS violating_orders,
       coalesce(sum(revenue), 0)::DECIMAL(22, 2) AS affected_revenue, min(order_id) AS first_order_id
FROM rules
LEFT JOIN (
    SELECT * FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (order_id, revenue)) INTO NAME rule VALUE broken) WHERE broken
) USING (rule)
GROUP BY 1
