SELECT report_key, version_id, versions, document IS NOT NULL AS readable,
       document ->> '$.file_name' AS file_name,
       coalesce(document ->> '$.validation_status', 'UNKNOWN') AS validation_status,
       coalesce((document ->> '$.stats.total_rows')::BIGINT, 0) AS total_rows,
       (document ->> '$.stats.duplicate_orders')::BIGINT AS duplicate_orders,
       (document ->> '$.stats.invalid_amounts')::BIGINT AS invalid_amounts,
       document ->> '$.stats.date_range.min' AS min_order_date,
       document ->> '$.stats.date_range.max' AS max_order_date,
       CASE WHEN json_type(document, '$.issues') = 'ARRAY'
            THEN coalesce(array_to_string(document ->> '$.issues[*]', '; '), '') END AS issues,
       CASE WHEN json_type(document, '$.stats.null_values') = 'OBJECT'
            THEN coalesce(list_sum((document ->> '$.stats.null_values.*')::BIGINT[]), 0)::BIGINT END AS null_cells
FROM ${latest_reports}
