-- Each listed object's size in MiB, rounded half to even.
SELECT object_key, round_even((size_bytes * 100)::DOUBLE / 1048576, 0) / 100 AS file_size_mb FROM store_objects
