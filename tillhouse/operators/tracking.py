"""Audit records and metric data points for files dispatched by the quality gate.

Row counts refer to a file's input rows, not the rows that were loaded from it.
"""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import utc_date
from tillhouse.functions.measures import zero_if_null
from tillhouse.operators.routing import ETL

# Target jobs for accepted and quarantined files, respectively.
ETL_JOB = "etl-sales-data"
QUALITY_JOB = "data-quality-check"


class CapacityTier(NamedTuple):
    """Capacity units required for a file that meets both the size and row count thresholds."""

    units: int
    size_mb: int
    rows: int


MIN_CAPACITY = 2
CAPACITY_TIERS = (
    CapacityTier(5, 10, 10_000),
    CapacityTier(10, 100, 100_000),
    CapacityTier(20, 500, 1_000_000),
)


def load_audit(
    routed_df: DataFrame, run_id: str, triggered_at: datetime, *passthrough_cols: str
) -> DataFrame:
    """Build one audit record per routed file, with any `passthrough_cols` first.

    The record id is derived from the run id, those columns and the file name, so it is unique and
    stable across retries.
    """
    return routed_df.select(
        *passthrough_cols,
        F.col("source_file").alias("input_file"),
        F.when(F.col("route") == ETL, ETL_JOB).otherwise(QUALITY_JOB).alias("job_name"),
        F.concat_ws("-", F.lit(run_id), *passthrough_cols, F.sha1("source_file")).alias(
            "run_id"
        ),
        zero_if_null("file_size_mb").alias("file_size_mb"),
        "total_rows",
        F.lit(triggered_at).alias("triggered_at"),
        "validation_status",
    )


def metric_points(audit_df: DataFrame) -> DataFrame:
    """Return two data points for each audit record: file size and row count."""
    size_point = _metric_point("FileSizeProcessed", "None", "file_size_mb")
    rows_point = _metric_point("RowsProcessed", "Count", "total_rows")
    return audit_df.select(
        "job_name", "triggered_at", F.inline(F.array(size_point, rows_point))
    )


def load_metrics(audit_df: DataFrame, *group_cols: Column) -> DataFrame:
    """Return the count, sum and max of the data points per job, metric and any extra `group_cols`."""
    return (
        metric_points(audit_df)
        .groupBy(*group_cols, "job_name", "metric", "unit")
        .agg(
            F.count("*").alias("points"),
            F.sum("value").alias("total_value"),
            F.max("value").alias("max_value"),
        )
    )


def load_capacity_tiers(audit_df: DataFrame) -> DataFrame:
    """Aggregate dispatch count, size in MiB and row count by job, UTC month and required capacity.

    A file without a report is treated as having zero rows, so it gets the minimum capacity regardless
    of size. `undersized` counts the zero-row files whose size alone would qualify for a higher tier.
    """
    size_mb = F.col("file_size_mb")
    row_count = zero_if_null("total_rows")
    eligible_units = (
        F.when((size_mb >= tier.size_mb) & (row_count >= tier.rows), tier.units)
        for tier in CAPACITY_TIERS
    )
    units = F.greatest(F.lit(MIN_CAPACITY), *eligible_units).alias("capacity_units")
    month = F.trunc(utc_date("triggered_at"), "month").alias("dispatch_month")
    return audit_df.groupBy("job_name", month, units).agg(
        F.count("*").alias("dispatches"),
        F.sum(size_mb).alias("total_size_mb"),
        F.sum(row_count).alias("total_rows"),
        F.count_if((row_count == 0) & (size_mb >= CAPACITY_TIERS[0].size_mb)).alias(
            "undersized"
        ),
    )


def _metric_point(metric: str, unit: str, value_col: str) -> Column:
    return F.struct(
        F.lit(metric).alias("metric"),
        F.lit(unit).alias("unit"),
        zero_if_null(value_col).cast("double").alias("value"),
    )
