"""Profile any number of raw files in one job and assign each a validation status.

All statistics use map-side partial aggregation, so a very large file is profiled by many tasks.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.parsing import parse_double
from tillhouse.operators.lookups import join_one_to_one
from tillhouse.schemas import SALES_COLUMNS, ReadStatus

PASSED = "PASSED"
WARNING = "WARNING"
UNKNOWN = "UNKNOWN"
ERROR = "ERROR"

# SQL expressions that flatten a nested quality report into top-level columns.
FLAT_REPORT = (
    "processed_at",
    "validation_status",
    "array_join(issues, '; ') AS issues",
    "stats.total_rows",
    "stats.duplicate_orders",
    "stats.invalid_amounts",
    "stats.date_range.min AS min_order_date",
    "stats.date_range.max AS max_order_date",
    *(f"stats.null_values.{name} AS null_{name}" for name in SALES_COLUMNS),
)


def count_invalid_amounts() -> Column:
    """Count non-positive amounts. Null and unparseable amounts are dropped later and not counted."""
    return F.count_if(parse_double("sales_amount") <= 0).alias("invalid_amounts")


def _row_count() -> Column:
    return F.count("*").alias("total_rows")


def _null_counts() -> list[Column]:
    return [
        F.expr(f"count_if({name} IS NULL) AS null_{name}") for name in SALES_COLUMNS
    ]


def _date_range() -> list[Column]:
    return [
        F.min("order_date").alias("min_order_date"),
        F.max("order_date").alias("max_order_date"),
    ]


def _add_missing_columns(raw_df: DataFrame) -> DataFrame:
    """Add any missing sales columns so that they are profiled as all-null."""
    missing_cols = {
        name: F.lit(None).cast("string")
        for name in SALES_COLUMNS
        if name not in raw_df.columns
    }
    return raw_df.withColumns(missing_cols) if missing_cols else raw_df


def _duplicate_counts(raw_df: DataFrame, group_col: str, key_col: str) -> DataFrame:
    return (
        raw_df.groupBy(group_col, key_col)
        .agg((F.count("*") - 1).alias("duplicate_orders"))
        .drop(key_col)
    )


def profile_row_count(raw_df: DataFrame, group_col: str = "source_file") -> DataFrame:
    """Return `total_rows` per group, including duplicates."""
    return raw_df.groupBy(group_col).agg(_row_count())


def profile_nulls(raw_df: DataFrame, group_col: str = "source_file") -> DataFrame:
    """Return a `null_<column>` count for each sales column. Empty strings and `NA` are not nulls."""
    return _add_missing_columns(raw_df).groupBy(group_col).agg(*_null_counts())


def profile_invalid_amounts(
    raw_df: DataFrame, group_col: str = "source_file"
) -> DataFrame:
    """Return `invalid_amounts` per group: the number of rows with a non-positive numeric amount."""
    return _add_missing_columns(raw_df).groupBy(group_col).agg(count_invalid_amounts())


def profile_date_range(raw_df: DataFrame, group_col: str = "source_file") -> DataFrame:
    """Return the min and max `order_date`, compared as strings so malformed dates surface at either end."""
    return _add_missing_columns(raw_df).groupBy(group_col).agg(*_date_range())


def profile_duplicates(
    raw_df: DataFrame, group_col: str = "source_file", key_col: str = "order_id"
) -> DataFrame:
    """Count the rows beyond the first for each key as `duplicate_orders`. Null keys are treated as equal."""
    return (
        _duplicate_counts(raw_df, group_col, key_col)
        .groupBy(group_col)
        .agg(F.sum("duplicate_orders").alias("duplicate_orders"))
    )


def profile_files(raw_df: DataFrame, manifest_df: DataFrame | None = None) -> DataFrame:
    """Compute all statistics, one row per file. With a manifest, files with no rows are included too.

    Only the duplicate count needs a row-level shuffle, limited to the file and order id columns.
    Other counts are pre-aggregated by file and date, since a string min/max forces a sort-based aggregate.
    """
    raw_df = _add_missing_columns(raw_df)
    daily_df = raw_df.groupBy("source_file", "order_date").agg(
        _row_count(), count_invalid_amounts(), *_null_counts()
    )
    duplicates_df = _duplicate_counts(raw_df, "source_file", "order_id").filter(
        "duplicate_orders > 0"
    )
    partials_df = daily_df.unionByName(duplicates_df, allowMissingColumns=True)
    if manifest_df is not None:
        partials_df = partials_df.unionByName(
            manifest_df.select("source_file"), allowMissingColumns=True
        )
    count_cols = [
        name
        for name in partials_df.columns
        if name not in ("source_file", "order_date")
    ]
    sum_exprs = (F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_cols)
    return partials_df.groupBy("source_file").agg(*sum_exprs, *_date_range())


def quality_verdict(profile_df: DataFrame) -> DataFrame:
    """Add `issues` and `validation_status`. Duplicates and invalid amounts trigger a warning; nulls do not."""
    duplicate_count = F.col("duplicate_orders")
    invalid_count = F.col("invalid_amounts")
    issues = F.array(
        F.when(
            duplicate_count > 0,
            F.format_string("Found %d duplicate orders", duplicate_count),
        ),
        F.when(
            invalid_count > 0,
            F.format_string("Found %d invalid amounts", invalid_count),
        ),
    )
    return profile_df.withColumns(
        {
            "issues": F.array_compact(issues),
            "validation_status": F.when(
                duplicate_count + invalid_count > 0, WARNING
            ).otherwise(PASSED),
        }
    )


def quality_report(
    raw_df: DataFrame, processed_at: datetime, manifest_df: DataFrame | None = None
) -> DataFrame:
    """Build one nested quality report per file, matching `schemas.REPORT_SCHEMA`.

    If the manifest has a `read_status` column, it is included along with `skipped_lines`. Unreadable
    or missing files are then marked `ERROR` instead of passing as empty files.
    """
    null_values = F.create_map(
        *(expr for name in SALES_COLUMNS for expr in (F.lit(name), f"null_{name}"))
    )
    date_range = F.struct(
        F.col("min_order_date").alias("min"), F.col("max_order_date").alias("max")
    )
    reports_df = quality_verdict(profile_files(raw_df, manifest_df)).select(
        F.lit("tillhouse").alias("processed_by"),
        F.lit(processed_at).alias("processed_at"),
        F.col("source_file").alias("file_name"),
        "validation_status",
        "issues",
        F.struct(
            "total_rows",
            null_values.alias("null_values"),
            "duplicate_orders",
            "invalid_amounts",
            date_range.alias("date_range"),
        ).alias("stats"),
    )
    if manifest_df is None or "read_status" not in manifest_df.columns:
        return reports_df
    read_status_df = manifest_df.selectExpr(
        "source_file AS file_name", "read_status", "skipped_lines"
    )
    error_status = F.when(
        F.col("read_status").isin(ReadStatus.UNREADABLE, ReadStatus.MISSING), ERROR
    )
    reports_df = join_one_to_one(reports_df, read_status_df, "file_name")
    return reports_df.withColumn(
        "validation_status", F.coalesce(error_status, "validation_status")
    )
