"""Entry points that run the audits against a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.audits import facts, feeds, loads, structure
from tillhouse.datasets.tables import read_table, read_tables


def fact_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize primary key, check constraint and derived column violations in the fact table."""
    return facts.fact_integrity_audit(read_table(spark, data_dir, "sales_fact"))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loaded orders priced far from the product's median, e.g. due to a misplaced decimal point."""
    return facts.price_outliers(read_table(spark, data_dir, "sales_fact"))


def resent_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find corrections that are ignored because only the first loaded version of an order is kept."""
    return facts.resent_order_changes(
        *read_tables(spark, data_dir, "raw_sales", "sales_fact")
    )


def file_structure_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the encoding and header of each uploaded CSV file and detect exact duplicate uploads."""
    return structure.file_structure_check(read_table(spark, data_dir, "landing_files"))


def feed_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validation failures and late-arriving orders by feed and upload month."""
    return feeds.feed_quality_trend(
        *read_tables(spark, data_dir, "raw_sales", "store_objects")
    )


def quarantine_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the valid orders and revenue withheld when the quality gate quarantines entire files."""
    return feeds.quarantine_impact(
        *read_tables(spark, data_dir, "raw_sales", "sales_fact")
    )


def cross_file_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that appear in multiple files, as exact duplicates or conflicting versions."""
    return feeds.cross_file_duplicates(read_table(spark, data_dir, "raw_sales"))


def overlapping_file_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group files that share orders and must be reloaded together."""
    return feeds.overlapping_file_groups(read_table(spark, data_dir, "raw_sales"))


def report_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag files with a missing, corrupt or stale report, as well as orphaned reports."""
    return loads.report_coverage_audit(
        *read_tables(spark, data_dir, "store_objects", "report_docs")
    )


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile uploads with notifications and job runs to flag files never loaded or loaded more than once."""
    return loads.load_reconciliation(
        *read_tables(spark, data_dir, "store_objects", "file_events", "job_runs")
    )


def load_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dispatched files whose row count is far above or below their feed's trailing median."""
    return loads.load_volume_anomalies(read_table(spark, data_dir, "load_audit"))


def recent_job_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent load runs with their state, duration and error message."""
    return loads.recent_job_runs(read_table(spark, data_dir, "job_runs"))


def job_failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize unsuccessful load runs by cause and count the files that are still not loaded."""
    return loads.job_failure_causes(read_table(spark, data_dir, "job_runs"))


def job_run_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent load runs and total worker time per day."""
    return loads.job_run_concurrency(read_table(spark, data_dir, "job_runs"))
