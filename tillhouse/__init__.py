"""Tillhouse: a Spark pipeline that loads sales files into a validated fact table and builds reports from it."""

__version__ = "0.1.0"
