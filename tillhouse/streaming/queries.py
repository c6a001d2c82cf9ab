"""Queries that replay a dataset folder through the streaming jobs. Each returns its final stored result."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.datasets.replay import (
    in_any_order,
    assign_batches_by,
    split_into_batches,
    replay,
)
from tillhouse.datasets.sandbox import Sandbox
from tillhouse.datasets.tables import RUN_TIME, read_table, read_tables
from tillhouse.sources.landing import write_objects
from tillhouse.streaming import arrivals, summaries


def arrival_trigger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load requests generated from the stream of file-arrival notifications."""
    root = Sandbox(spark).root
    replay(
        partial(arrivals.stream_load_requests, root=root),
        in_any_order(read_table(spark, data_dir, "file_events")),
    )
    return arrivals.read_load_requests(spark, root)


def stream_launch_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delay from each upload event to its run, flagging uploads with no run within an hour."""
    root = Sandbox(spark).root
    tables = read_tables(spark, data_dir, "file_events", "job_runs")
    replay(partial(arrivals.stream_launch_delay, root=root), *map(in_any_order, tables))
    return arrivals.read_launch_delays(spark, root)


def stream_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current alert for each file with duplicate orders or invalid amounts."""
    root = Sandbox(spark).root
    raw = read_table(spark, data_dir, "raw_sales").select(
        "source_file", "order_id", "sales_amount"
    )
    replay(partial(summaries.stream_quality_alerts, root=root), in_any_order(raw))
    return summaries.read_quality_alerts(spark, root)


def stream_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running totals of revenue, orders and distinct customers by month and region."""
    root = Sandbox(spark).root
    columns = ("year", "month", "region", "customer_id", "sales_amount", "revenue")
    fact = read_table(spark, data_dir, "sales_fact").select(*columns)
    replay(partial(summaries.stream_monthly_revenue, root=root), in_any_order(fact))
    return summaries.read_monthly_revenue(spark, root)


def stream_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's current value segment and when they first reached the higher segments."""
    root = Sandbox(spark).root
    columns = ("customer_id", "order_date", "revenue", "processed_timestamp")
    batches = assign_batches_by(
        read_table(spark, data_dir, "sales_fact").select(*columns),
        summaries.load_time(),
    )
    replay(partial(summaries.stream_customer_segments, root=root), batches)
    return summaries.read_customer_segments(spark, root)


def stream_load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly size and row metrics for each job."""
    root = Sandbox(spark).root
    replay(
        partial(summaries.stream_load_metrics, root=root),
        in_any_order(read_table(spark, data_dir, "load_audit")),
    )
    return summaries.read_load_metrics(spark, root)
