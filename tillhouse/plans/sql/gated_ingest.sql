WITH fates AS (
    SELECT source_file, validation_status, route, loaded.revenue,
           CASE WHEN route = 'quarantine' THEN 'quarantined'
                WHEN order_id IS NULL OR (amount > 0) IS NOT TRUE THEN 'filtered'
                WHEN loadable.quantity IS NULL THEN 'rejected'
                WHEN loaded.quantity IS NULL THEN 'already_loaded'
                ELSE 'loaded' END AS fate
    FROM ${typed_rows}
    JOIN ${route_by_quality} USING (source_file)
    LEFT JOIN ${loadable_orders} AS loadable USING (source_file, order_id)
    LEFT JOIN ${gated_orders} AS loaded USING (source_file, order_id)
)
SELECT source_file, validation_status, route, count(*) AS raw_rows,
       count(*) FILTER (fate = 'quarantined') AS quarantined, count(*) FILTER (fate = 'filtered') AS filtered,
       count(*) FILTER (fate = 'rejected') AS rejected, count(*) FILTER (fate = 'already_loaded') AS already_loaded,
       count(*) FILTER (fate = 'loaded') AS loaded, coalesce(sum(revenue), 0)::DECIMAL(22, 2) AS loaded_revenue
FROM fates
GROUP BY ALL
