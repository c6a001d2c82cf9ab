"""Run the batch jobs on a dataset directory. Each writes to a sandbox and returns its output."""

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.datasets.replay import assign_batches_by, replay
from tillhouse.datasets.sandbox import Sandbox
from tillhouse.datasets.tables import (
    AS_OF,
    RUN_TIME,
    read_table,
    read_tables,
    table_path,
)
from tillhouse.functions.keys import is_sales_upload
from tillhouse.functions.measures import total
from tillhouse.operators.profiling import (
    FLAT_REPORT,
    WARNING,
    profile_files,
    quality_report,
    quality_verdict,
)
from tillhouse.operators.tracking import ETL_JOB
from tillhouse.plans import maintenance, refresh, runs, validation
from tillhouse.plans.dispatch import dispatch_files, dispatch_uploads, with_file_sizes
from tillhouse.plans.diverted import check_diverted_files
from tillhouse.plans.etl import run_etl
from tillhouse.plans.runs import Run
from tillhouse.schemas import AUDIT_SCHEMA, REPORT_SCHEMA
from tillhouse.sources.documents import import_reports, quality_report_sink
from tillhouse.sources.landing import file_manifest
from tillhouse.streaming.overlapping import OverlappingLoads

# Number of batches the files arrive in when simulating concurrent loads.
_ARRIVAL_BATCHES = 6


def sales_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all raw rows as one batch, write a snapshot and append it to a table."""
    sandbox = Sandbox(spark)
    raw_path = table_path(data_dir, "raw_sales")
    target_table = sandbox.table_name("processed_sales")
    return run_etl(
        spark,
        ETL_JOB,
        raw_path,
        sandbox.root,
        target_table,
        input_format="parquet",
        at=RUN_TIME,
    ).snapshot


def file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each raw file's quality report as JSON and read it back as a flattened row."""
    reports_df = quality_report(_read_raw_sales(spark, data_dir), RUN_TIME)
    stored_df = quality_report_sink(
        reports_df, _start_run(Sandbox(spark)).folder(runs.REPORTS)
    )
    return stored_df.selectExpr("file_name", "report_key", *FLAT_REPORT)


def gate_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each file in the event notifications by its stored quality report and return the audit records."""
    tables = read_tables(spark, data_dir, "file_events", "report_docs", "store_objects")
    return dispatch_files(*tables, _start_run(Sandbox(spark), "dispatch"))


def diverted_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each quarantined file's quality issues and how much of it is recoverable."""
    return check_diverted_files(
        _read_raw_sales(spark, data_dir), _start_run(Sandbox(spark))
    )


def concurrent_file_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders added to the fact table by concurrent runs, each triggered as its files arrive."""
    sandbox = Sandbox(spark)
    table = sandbox.copy_fact_table(data_dir)
    existing_load_ids = table.loads()
    with OverlappingLoads(table, sandbox.root, at=RUN_TIME) as loads:
        replay(
            loads.watch,
            assign_batches_by(
                _read_raw_sales(spark, data_dir), "source_file", _ARRIVAL_BATCHES
            ),
            count=_ARRIVAL_BATCHES,
        )
    return (
        table.with_load_ids()
        .filter(~F.col("load_id").isin(*existing_load_ids))
        .drop("load_id")
    )


def validate_then_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write quality reports in one run, route uploads by the stored reports in another, and return the audit records."""
    sandbox = Sandbox(spark)
    raw_df, legacy_reports_df, listing_df = read_tables(
        spark, data_dir, "raw_sales", "report_docs", "store_objects"
    )
    _start_run(sandbox, "import").store(legacy_reports_df, runs.REPORTS, import_reports)
    validation.validate_rows(raw_df, _start_run(sandbox, "validation"))
    keys_df = (
        listing_df.filter(is_sales_upload("object_key"))
        .select("object_key")
        .union(raw_df.select("source_file"))
        .distinct()
    )
    origin_expr = "decode(report_run, 'validation', 'new', 'import', 'earlier', 'none') AS report_origin"
    return dispatch_uploads(
        with_file_sizes(keys_df, listing_df), _start_run(sandbox, "dispatch")
    ).selectExpr(
        "input_file",
        origin_expr,
        "validation_status",
        "total_rows",
        "job_name",
        "file_size_mb",
        "run_id",
        "triggered_at",
    )


def landing_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload's read status and validation result, without loading any data."""
    sandbox = Sandbox(spark)
    return validation.validate_landing(
        spark, sandbox.unpack_landing_files(data_dir), _start_run(sandbox)
    )


def warehouse_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop, recreate and reload the fact table with bucketing, then return per-customer aggregates."""
    sandbox = Sandbox(spark)
    old_table = sandbox.copy_fact_table(data_dir)
    run = _start_run(sandbox)
    num_buckets = spark.sparkContext.defaultParallelism
    table = maintenance.rebuild_warehouse(
        _read_raw_sales(spark, data_dir), old_table.name, run, num_buckets, AS_OF
    )
    # Read the files directly: in a bucketed scan, one task would read a skewed customer's entire bucket.
    return (
        table.written_by(run.run_id)
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("total_orders"),
            total("revenue").alias("lifetime_value"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )


def fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw files into the fact table by order id and return the resulting table."""
    sandbox = Sandbox(spark)
    return maintenance.upsert_facts(
        _read_raw_sales(spark, data_dir),
        sandbox.copy_fact_table(data_dir),
        _start_run(sandbox),
    )


def fact_key_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the fact table to one row per order, reporting the rows and revenue removed for each."""
    fact_df = read_table(spark, data_dir, "sales_fact")
    return maintenance.repair_fact_keys(
        fact_df, Sandbox(spark).empty_fact_table(), "repair"
    )


def monthly_revenue_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the monthly revenue view from loads before December 2024, then refresh it with later loads."""
    fact_df = read_table(spark, data_dir, "sales_fact")
    is_new = _loaded_since(2024, 12)
    summary = refresh.monthly_summary(spark, Sandbox(spark).root)
    refresh.refresh_monthly_revenue(
        summary, fact_df.filter(~is_new), new_rows=None, batch=0
    )
    refresh.refresh_monthly_revenue(summary, fact_df, fact_df.filter(is_new), batch=1)
    action = (
        F.when(F.col("first_batch") == 1, "inserted")
        .when(F.col("last_batch") == 1, "updated")
        .otherwise("kept")
    )
    return (
        summary.read()
        .withColumn("refresh_action", action)
        .drop("first_batch", "last_batch")
    )


def customer_analytics_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the customer summary from loads before October 2024, then merge in three monthly loads."""
    fact_df = read_table(spark, data_dir, "sales_fact")
    months = (10, 11, 12)
    batch_col = sum(_loaded_since(2024, month).cast("int") for month in months)
    summary = refresh.customer_summary(spark, Sandbox(spark).root)
    for batch in range(len(months) + 1):
        refresh.merge_customer_load(summary, fact_df.filter(batch_col == batch), batch)
    return refresh.stored_customer_analytics(summary, AS_OF)


def _loaded_since(year: int, month: int) -> Column:
    return (
        F.col("processed_timestamp") >= datetime(year, month, 1, tzinfo=UTC)
    ).eqNullSafe(True)


def _read_raw_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_sales")


def _start_run(sandbox: Sandbox, run_id: str | None = None) -> Run:
    return Run.start(sandbox.root, run_id, RUN_TIME)
