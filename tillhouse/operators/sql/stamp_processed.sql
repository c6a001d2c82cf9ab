SELECT *, TIMESTAMPTZ '2026-01-01 00:00:00+00' AS processed_timestamp FROM raw_sales
