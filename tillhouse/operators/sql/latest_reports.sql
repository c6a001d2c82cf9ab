-- The latest version under each report key. `document` is null unless the body is a JSON object.
SELECT report_key, version_id, written_at, count(*) OVER (PARTITION BY report_key) AS versions,
       CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS document
FROM report_docs
QUALIFY row_number() OVER (PARTITION BY report_key ORDER BY written_at DESC, version_id DESC) = 1
