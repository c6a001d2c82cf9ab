WITH actions AS (
    SELECT [year::VARCHAR, month::VARCHAR, category] AS grouped_by,
           CASE count(*) FILTER (processed_timestamp >= TIMESTAMPTZ '2024-12-01 00:00:00+00')
                WHEN 0 THEN 'kept' WHEN count(*) THEN 'inserted' ELSE 'updated' END AS refresh_action
    FROM sales_fact GROUP BY 1
)
SELECT * EXCLUDE (grouped_by)
FROM ${monthly_revenue_view} JOIN actions ON grouped_by IS NOT DISTINCT FROM [year::VARCHAR, month::VARCHAR, category]
