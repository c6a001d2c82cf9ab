"""Run individual load steps on a dataset directory to inspect their effect on the raw data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.datasets.tables import RUN_TIME, read_table
from tillhouse.functions.keys import mebibytes
from tillhouse.operators import (
    cleaning,
    constraints,
    primary_key,
    profiling,
    routing,
    tracking,
)
from tillhouse.schemas import FACT_COLUMNS


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining after each cleaning stage."""
    return cleaning.stage_counts(_read_raw_sales(spark, data_dir))


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw rows with a null order id."""
    return cleaning.drop_null_keys(_read_raw_sales(spark, data_dir))


def keep_positive_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows with a positive numeric amount."""
    return cleaning.keep_positive_amounts(_read_raw_sales(spark, data_dir))


def dedup_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the usable raw rows to one per order, retaining its source file."""
    return cleaning.dedup_orders(
        cleaning.filter_usable_rows(_read_raw_sales(spark, data_dir))
    )


def parse_order_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows with the order date strictly parsed."""
    return cleaning.parse_order_date(_read_raw_sales(spark, data_dir))


def cast_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows with quantity and amount cast to numeric types."""
    return cleaning.cast_measures(_read_raw_sales(spark, data_dir))


def stamp_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the run's processing timestamp to the raw rows."""
    return cleaning.stamp_processed(_read_raw_sales(spark, data_dir), RUN_TIME)


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the order date's year, month and quarter to the raw rows."""
    return cleaning.calendar_parts(parse_order_date(spark, data_dir))


def derive_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the derived revenue to the raw rows."""
    return cleaning.derive_revenue(cast_measures(spark, data_dir))


def conform_to_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each file's cleaned orders to the fact schema, flagging cast errors in money columns."""
    error_flags = (
        F.col(f"cast_errors.{name}").alias(f"bad_{name}")
        for name in constraints.MONEY_COLUMNS
    )
    return _conformed_orders(spark, data_dir).select(
        *FACT_COLUMNS, "source_file", *error_flags
    )


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's cleaned orders with their constraint violations (empty for valid orders)."""
    violations = F.expr(
        "array_join(array_sort(transform(violations, v -> concat(v.column_name, ' ', v.rule))), '; ')"
    )
    checked_df = constraints.check_constraints(_conformed_orders(spark, data_dir))
    return checked_df.select("source_file", "order_id", violations.alias("violations"))


def constraint_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every fact table constraint violation in the cleaned orders, with the offending raw value."""
    return constraints.constraint_rejects(_read_raw_sales(spark, data_dir))


def new_keys_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's loadable rows for orders that are not yet in the fact table."""
    loadable_df = constraints.loadable_orders(
        _read_raw_sales(spark, data_dir), RUN_TIME
    )
    return primary_key.new_keys_only(
        loadable_df, read_table(spark, data_dir, "sales_fact")
    )


def profile_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each file."""
    return profiling.profile_row_count(_read_raw_sales(spark, data_dir))


def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls per column in each file."""
    return profiling.profile_nulls(_read_raw_sales(spark, data_dir))


def profile_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate rows by order id in each file."""
    return profiling.profile_duplicates(_read_raw_sales(spark, data_dir))


def profile_invalid_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-positive amounts in each file."""
    return profiling.profile_invalid_amounts(_read_raw_sales(spark, data_dir))


def profile_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's min and max order date, compared as strings."""
    return profiling.profile_date_range(_read_raw_sales(spark, data_dir))


def quality_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's validation status and issues."""
    issues = F.array_join("issues", "; ").alias("issues")
    return _quality_verdicts(spark, data_dir).select(
        "source_file", "validation_status", issues
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's full quality report as a flattened row, without storing it."""
    return profiling.quality_report(
        _read_raw_sales(spark, data_dir), RUN_TIME
    ).selectExpr("file_name", *profiling.FLAT_REPORT)


def route_by_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each file and return its resulting route."""
    return routing.route_by_quality(
        _quality_verdicts(spark, data_dir).select(
            "source_file", "total_rows", "validation_status"
        )
    )


def quality_report_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stored quality report for each key, including corrupt reports."""
    return routing.quality_report_scan(read_table(spark, data_dir, "report_docs"))


def attach_quality_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw file with the validation status and row count from its stored report."""
    files_df = _read_raw_sales(spark, data_dir).select("source_file").distinct()
    return routing.attach_quality_status(
        files_df, read_table(spark, data_dir, "report_docs")
    )


def route_by_stored_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows with their file's stored validation status and the resulting route."""
    df = routing.attach_quality_status(
        _read_raw_sales(spark, data_dir), read_table(spark, data_dir, "report_docs")
    )
    return routing.route_by_quality(df).withColumnRenamed("total_rows", "reported_rows")


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit record each raw file would get if it were validated and dispatched now."""
    sizes_df = read_table(spark, data_dir, "store_objects").select(
        F.col("object_key").alias("source_file"),
        mebibytes("size_bytes").alias("file_size_mb"),
    )
    routed_df = route_by_quality(spark, data_dir).join(sizes_df, "source_file", "left")
    return tracking.load_audit(routed_df, f"{RUN_TIME:%Y%m%d_%H%M%S}", RUN_TIME)


def load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate file size and row count metrics per job across all audit records."""
    return tracking.load_metrics(read_table(spark, data_dir, "load_audit"))


def load_capacity_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dispatched files by job, month and required cluster capacity."""
    return tracking.load_capacity_tiers(read_table(spark, data_dir, "load_audit"))


def _read_raw_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_sales")


def _conformed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return constraints.conform_to_fact(
        cleaning.clean_each_file(_read_raw_sales(spark, data_dir), RUN_TIME)
    )


def _quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.quality_verdict(
        profiling.profile_files(_read_raw_sales(spark, data_dir))
    )
