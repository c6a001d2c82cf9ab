WITH customers AS (
    SELECT customer_id, recency_days, frequency, coalesce(monetary_value, 0) AS monetary_value, count(*) OVER () AS n
    FROM ${customer_rfm}
)
SELECT * EXCLUDE (n),
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INTEGER AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // n)::INTEGER AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary_value) - 1) // n)::INTEGER AS m_score,
       concat(r_score, f_score, m_score) AS rfm_code
FROM customers
