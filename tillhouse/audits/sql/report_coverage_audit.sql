SELECT report_key, object_key, coalesce(versions, 0) AS versions, written_at,
       CASE WHEN object_key IS NULL THEN 'orphan' WHEN versions IS NULL THEN 'missing'
            WHEN document IS NULL THEN 'unreadable' WHEN written_at < modified_at THEN 'stale'
            ELSE 'current' END AS coverage
FROM (
    SELECT *, replace(replace(object_key, 'raw/', 'metadata/'), '.csv', '_metadata.json') AS report_key
    FROM ${admitted_objects}
)
FULL JOIN ${latest_reports} USING (report_key)
