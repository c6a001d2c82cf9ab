"""Schemas and readers for a dataset: a folder with one Parquet table per retail record type.

The `queries` modules run the jobs on such a folder. They use a fixed run time and as-of date, so
results are reproducible.
"""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse import schemas

RUN_TIME = datetime(2026, 1, 1, tzinfo=UTC)
AS_OF = date(2025, 1, 1)

TABLE_SCHEMAS = {
    "raw_sales": schemas.RAW_SCHEMA,
    "sales_fact": schemas.FACT_SCHEMA,
    "landing_files": "object_key string, modified_at timestamp, content binary",
    "store_objects": "object_key string, size_bytes bigint, modified_at timestamp",
    "file_events": schemas.EVENT_SCHEMA,
    "report_docs": "version_id bigint, report_key string, written_at timestamp, body string",
    "job_runs": schemas.JOB_RUN_SCHEMA,
    "load_audit": schemas.AUDIT_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]
