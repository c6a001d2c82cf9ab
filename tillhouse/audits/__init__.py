"""Audits of source feeds, load runs and the fact table."""
