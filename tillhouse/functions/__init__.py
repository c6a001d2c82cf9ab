"""Column expressions shared by the jobs, using only Spark's built-in functions."""
