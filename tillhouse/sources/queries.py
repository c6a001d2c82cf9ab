"""Queries that run the sources and sinks on a dataset folder. Sink queries return the data they wrote."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.datasets.sandbox import Sandbox
from tillhouse.datasets.tables import RUN_TIME, read_table
from tillhouse.functions.dates import utc_date
from tillhouse.functions.measures import total
from tillhouse.operators.cleaning import clean_each_file
from tillhouse.operators.profiling import quality_report
from tillhouse.runtime.workspace import materialize
from tillhouse.sources import documents, fact_table, landing, snapshots


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the supported files in the landing folder's raw zone, with their format and size."""
    return landing.file_manifest(
        spark, Sandbox(spark).unpack_landing_files(data_dir)
    ).drop("modified_at")


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the uploaded CSV files as strings, resolving columns from each file's header."""
    return landing.csv_scan(spark, Sandbox(spark).unpack_landing_files(data_dir))


def multi_format_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the uploaded CSV, JSON and Parquet files into the common raw schema."""
    return landing.multi_format_scan(
        spark, Sandbox(spark).unpack_landing_files(data_dir)
    )


def parquet_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each raw file's cleaned orders to the run's snapshot and read it back."""
    processed = clean_each_file(read_table(spark, data_dir, "raw_sales"), RUN_TIME)
    return snapshots.parquet_snapshot(processed, Sandbox(spark).root, RUN_TIME)


def fact_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the stored orders to a new fact table in two loads and return its rows."""
    sandbox = Sandbox(spark)
    table_name, (older, newer) = sandbox.table_name(), _split_into_two_loads(
        read_table(spark, data_dir, "sales_fact")
    )
    fact_table.fact_table_load(older, table_name, sandbox.root, "older", reset=True)
    return fact_table.fact_table_load(newer, table_name, sandbox.root, "newer").read()


def clustered_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored orders to a table bucketed by customer and sorted by date, and read it back."""
    table = Sandbox(spark).empty_fact_table(
        buckets=spark.sparkContext.defaultParallelism
    )
    table.append(read_table(spark, data_dir, "sales_fact"), "history")
    return table.read()


def quality_report_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each raw file's quality report and return its key and the values the quality gate will read."""
    reports = quality_report(read_table(spark, data_dir, "raw_sales"), RUN_TIME)
    stored_reports = documents.quality_report_sink(reports, Sandbox(spark).root)
    return stored_reports.select(
        "file_name", "report_key", "validation_status", "stats.total_rows"
    )


def snapshot_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one snapshot per load month, compact them into a table and return per-partition statistics."""
    sandbox = Sandbox(spark)
    snapshots_root = f"{sandbox.root}/snapshots"
    load_month = F.trunc(utc_date("processed_timestamp"), "month")
    fact = read_table(spark, data_dir, "sales_fact").withColumn("loaded", load_month)
    fact.hint("rebalance", "loaded").write.parquet(snapshots_root, partitionBy="loaded")
    return (
        snapshots.compact_snapshots(
            spark, snapshots_root, sandbox.table_name("sales_by_month"), sandbox.root
        )
        .select("*", "_metadata.file_name")
        .groupBy("order_year", "order_month")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("order_id").alias("distinct_orders"),
            total("revenue").alias("total_revenue"),
            F.count_distinct("source_snapshot").alias("source_snapshots"),
            F.count_distinct("file_name").alias("file_count"),
        )
    )


def _split_into_two_loads(fact: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the orders into those dated before 2024 and those from 2024 onward."""
    is_older = F.col("order_date") < date(2024, 1, 1)
    return fact.filter(is_older), fact.filter(~is_older)
