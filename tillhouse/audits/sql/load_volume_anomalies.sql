SELECT run_id, string_split(input_file, '/')[3] AS feed, input_file, triggered_at, total_rows,
       median(total_rows) OVER recent AS usual_rows, if(total_rows > usual_rows, 'spike', 'drop') AS anomaly
FROM load_audit
WHERE total_rows > 0
WINDOW recent AS (PARTITION BY feed ORDER BY triggered_at, run_id ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER recent >= 5 AND (total_rows > 3 * usual_rows OR usual_rows > 3 * total_rows)
