-- The listed objects that a load would pick up.
SELECT * FROM store_objects WHERE regexp_full_match(object_key, '(?s)raw/.*\.(csv|json|parquet)')
