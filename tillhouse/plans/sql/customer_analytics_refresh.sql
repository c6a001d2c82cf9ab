WITH loads AS (
    SELECT customer_id,
           max(CASE WHEN processed_timestamp >= TIMESTAMPTZ '2024-12-01 00:00:00+00' THEN 3
                    WHEN processed_timestamp >= TIMESTAMPTZ '2024-11-01 00:00:00+00' THEN 2
                    WHEN processed_timestamp >= TIMESTAMPTZ '2024-10-01 00:00:00+00' THEN 1 ELSE 0 END) AS last_load
    FROM sales_fact GROUP BY 1
)
SELECT * FROM ${customer_analytics_view} JOIN loads USING (customer_id)
