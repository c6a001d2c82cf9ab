SELECT source_file, count(*) FILTER (amount <= 0) AS invalid_amounts FROM ${typed_rows} GROUP BY 1
