-- The fact rows that each file offers.
SELECT * EXCLUDE (violations) FROM ${checked_orders} WHERE len(violations) = 0
