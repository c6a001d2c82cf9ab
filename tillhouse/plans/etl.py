"""Basic ETL job: clean one batch, write a snapshot and append it to a table."""

import logging
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.cleaning import sales_etl
from tillhouse.runtime.folders import make_folder, qualify_path
from tillhouse.runtime.workspace import unique_name
from tillhouse.schemas import PROCESSED_COLUMNS
from tillhouse.sources.database import Database, jdbc_append
from tillhouse.sources.landing import read_raw
from tillhouse.sources.snapshots import parquet_snapshot

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class EtlResult:
    """The snapshot written by a run, with row counts before and after cleaning.

    The counts are observed metrics, so `raw_rows` can double-count rows reread after an executor is lost.
    """

    snapshot: DataFrame
    raw_rows: int
    processed_rows: int


def run_etl(
    spark: SparkSession,
    job_name: str,
    input_path: str,
    output_path: str,
    target_table: str,
    *,
    input_format: str = "csv",
    at: datetime | None = None,
    database: Database | None = None,
) -> EtlResult:
    """Clean the input as one batch, write a snapshot under `output_path` and append it to `target_table`.

    The target is a JDBC table if `database` is given and a catalog table otherwise. A missing catalog
    table is created under `output_path`. The append reads from the snapshot, so both get the same
    rows. Primary keys and constraints are not enforced; use `plans.ingest` for that.
    """
    at = at or datetime.now(UTC)
    raw_obs = Observation()
    processed_obs = Observation()
    row_count = F.count("*").alias("rows")
    raw_df = read_raw(spark, input_path, input_format).observe(raw_obs, row_count)
    snapshot_df = parquet_snapshot(
        sales_etl(raw_df, at)
        .select(*PROCESSED_COLUMNS)
        .observe(processed_obs, row_count),
        output_path,
        at,
    )
    _append(snapshot_df, target_table, output_path, database)
    raw_rows = raw_obs.get["rows"]
    processed_rows = processed_obs.get["rows"]
    log.info(
        "%s: %d raw rows, %d after cleaning, appended to %s",
        job_name,
        raw_rows,
        processed_rows,
        target_table,
    )
    return EtlResult(snapshot_df, raw_rows, processed_rows)


def _append(
    df: DataFrame, table_name: str, output_path: str, database: Database | None
) -> None:
    spark = df.sparkSession
    if database:
        jdbc_append(df, database, table_name)
        return
    if not spark.catalog.tableExists(table_name):
        location = qualify_path(spark, f"{output_path}/{unique_name('table')}")
        make_folder(spark, location)
        spark.catalog.createTable(table_name, location, "parquet", df.schema)
    df.select(*spark.table(table_name).columns).write.insertInto(table_name)
