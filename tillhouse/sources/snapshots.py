"""Write per-run Parquet snapshots and compact them into one table."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.runtime.folders import literal, qualify_path, write_parquet
from tillhouse.runtime.workspace import unique_name
from tillhouse.schemas import FACT_SCHEMA

ROWS_PER_FILE = 5_000_000


def parquet_snapshot(processed: DataFrame, root: str, run_time: datetime) -> DataFrame:
    """Write a snapshot to `root/processed_<yyyyMMdd_HHmmss>` and read it back.

    The folder is named after the run time in UTC, so a retry overwrites its earlier attempt.
    """
    return write_parquet(
        processed,
        f"{root}/processed_{run_time.astimezone(UTC):%Y%m%d_%H%M%S}",
        "overwrite",
    )


def compact_snapshots(
    spark: SparkSession,
    snapshots_root: str,
    table_name: str,
    table_root: str,
    rows_per_file: int = ROWS_PER_FILE,
    schema: str = FACT_SCHEMA,
) -> DataFrame:
    """Compact all snapshots under `snapshots_root` into a table partitioned by order month.

    Reads fact rows by default; pass `schemas.PROCESSED_SCHEMA` for cleaned rows. Each row is tagged
    with its `source_snapshot`. Rebalancing writes a small month to one file and splits a large one
    across tasks. A rerun writes a new folder under `table_root`, which must be outside
    `snapshots_root`, and points the table at it, leaving the previous output's files untouched.
    """
    if f"{qualify_path(spark, table_root)}/".startswith(
        f"{qualify_path(spark, snapshots_root)}/"
    ):
        raise ValueError(
            f"{table_root} lies in {snapshots_root}, so a rerun would take its own output for a snapshot"
        )
    if (
        spark.catalog.tableExists(table_name)
        and spark.catalog.getTable(table_name).tableType != "EXTERNAL"
    ):
        raise ValueError(
            f"{table_name} is no earlier compaction, and replacing it would delete its rows"
        )
    rows = (
        spark.read.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(literal(snapshots_root))
    )
    rows = rows.withColumns(
        {
            "source_snapshot": F.substring_index(
                F.substring_index("_metadata.file_path", "/", -2), "/", 1
            ),
            "order_year": F.year("order_date"),
            "order_month": F.month("order_date"),
        }
    )
    location = f"{table_root}/{unique_name('compacted')}"
    partition_columns = ("order_year", "order_month")
    writer = rows.hint("rebalance", *partition_columns).write.partitionBy(
        *partition_columns
    )
    writer.option("maxRecordsPerFile", rows_per_file).parquet(location)
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(?)", [table_name])
    spark.sql(
        f"CREATE TABLE IDENTIFIER(?) ({rows.schema.toNullable().toDDL()}) USING parquet "
        f"PARTITIONED BY ({', '.join(partition_columns)}) LOCATION ?",
        [table_name, qualify_path(spark, location)],
    )
    spark.catalog.recoverPartitions(table_name)
    return spark.table(table_name)
