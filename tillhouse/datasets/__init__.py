"""Run jobs on a folder of exported tables without modifying it, for dry runs and ad hoc queries."""
