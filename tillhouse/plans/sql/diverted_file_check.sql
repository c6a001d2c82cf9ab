WITH usable AS (
    SELECT source_file, count(*) AS n, count(DISTINCT sent) AS versions, count(DISTINCT order_id) AS orders
    FROM ${keep_positive_amounts} AS sent WHERE order_id IS NOT NULL GROUP BY 1
), sound AS (
    SELECT source_file, count(*) AS n, sum(revenue) AS revenue FROM ${loadable_orders} GROUP BY 1
), findings AS (
    SELECT source_file, issues, total_rows, null_order_id AS missing_ids,
           total_rows - null_order_id - coalesce(usable.n, 0) AS unusable_amounts,
           coalesce(usable.n - versions, 0) AS exact_copies, coalesce(versions - orders, 0) AS conflicting_versions,
           coalesce(orders, 0) - coalesce(sound.n, 0) AS rejected_orders, coalesce(sound.n, 0) AS sound_orders,
           coalesce(revenue, 0)::DECIMAL(22, 2) AS sound_revenue
    FROM ${file_verdicts}
    JOIN ${profile_nulls} USING (source_file)
    LEFT JOIN usable USING (source_file)
    LEFT JOIN sound USING (source_file)
    WHERE validation_status = 'WARNING'
)
SELECT *, CASE WHEN sound_orders + exact_copies = total_rows THEN 'release'
               WHEN sound_orders = 0 THEN 'resend' ELSE 'correct' END AS advice
FROM findings
