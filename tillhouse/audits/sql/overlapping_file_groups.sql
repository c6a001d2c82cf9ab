WITH RECURSIVE shared AS (
    SELECT DISTINCT a.source_file, b.source_file AS other, order_id
    FROM raw_sales a JOIN raw_sales b USING (order_id) WHERE a.source_file <> b.source_file
), links AS (SELECT DISTINCT source_file, other FROM shared),
reached (source_file, other) AS (
    SELECT DISTINCT source_file, source_file FROM raw_sales
    UNION
    SELECT reached.source_file, links.other FROM reached JOIN links ON links.source_file = reached.other
)
SELECT source_file, min(other) AS group_file, count(*) AS group_size,
       (SELECT count(DISTINCT order_id) FROM shared WHERE shared.source_file = reached.source_file) AS shared_orders
FROM reached
GROUP BY 1
