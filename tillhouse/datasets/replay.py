"""Replay stored tables through a streaming job, to backfill it or test checkpoint recovery.

Rows are delivered in batches. After each batch, the job starts from its checkpoint, processes the
available data and stops.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.runtime.folders import move_folder
from tillhouse.runtime.workspace import scratch_folder
from tillhouse.streaming.batches import watch_parquet

NUM_BATCHES = 3

_MAX_FILE_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


def in_any_order(rows: DataFrame) -> DataFrame:
    """Assign random batch IDs (`instalment`) to simulate out-of-order data and cross-batch duplicates."""
    return rows.withColumn("instalment", F.floor(F.rand(seed=1) * NUM_BATCHES))


def assign_batches_by(
    rows: DataFrame, column: Column | str, count: int = NUM_BATCHES
) -> DataFrame:
    """Assign ascending batch IDs (`instalment`) by range of a non-null column. Equal values share a batch."""
    value = F.col(column) if isinstance(column, str) else column
    ranges = (
        rows.select(value.alias("value")).distinct().repartitionByRange(count, "value")
    )
    upper_bounds = (
        ranges.withColumn("range", F.spark_partition_id())
        .groupBy("range")
        .agg(F.max("value").alias("end"))
    )
    exceeds_bounds = (
        (value > bound).cast("int")
        for bound in upper_bounds.toArrow()["end"].to_pylist()
    )
    return rows.withColumn("instalment", sum(exceeds_bounds, F.lit(0)))


def split_into_batches(rows: DataFrame) -> list[DataFrame]:
    """Return one DataFrame per batch ID (`instalment`), for non-streaming jobs."""
    return [
        rows.filter(F.col("instalment") == batch_id).drop("instalment")
        for batch_id in range(NUM_BATCHES)
    ]


def replay(
    start_query: Callable[..., StreamingQuery],
    *tables: DataFrame,
    count: int = NUM_BATCHES,
) -> None:
    """Replay the tables in batches by their `instalment` column. `start_query` takes one stream per table."""
    spark = tables[0].sparkSession
    with scratch_folder(spark, "replay") as scratch:
        folders = [f"{scratch}/{index}" for index in range(len(tables))]
        streams = []
        for folder, rows in zip(folders, tables):
            _write_batches(rows, f"{folder}/waiting", count)
            streams.append(
                watch_parquet(spark, f"{folder}/inbox", rows.drop("instalment").schema)
            )
        for batch_id in range(count):
            for folder in folders:
                move_folder(
                    spark,
                    f"{folder}/waiting/instalment={batch_id}",
                    f"{folder}/inbox/{batch_id}",
                )
            start_query(*streams).awaitTermination()


def _write_batches(rows: DataFrame, folder: str, count: int) -> None:
    """Write one partition per batch, using concurrent writers so that tasks do not sort and spill their rows."""
    conf = rows.sparkSession.conf
    previous_limit = conf.get(_MAX_FILE_WRITERS_CONF)
    # Spark falls back to sorting as soon as the limit is reached, so allow one extra writer.
    conf.set(_MAX_FILE_WRITERS_CONF, count + 1)
    try:
        rows.write.partitionBy("instalment").parquet(folder)
    finally:
        conf.set(_MAX_FILE_WRITERS_CONF, previous_limit)
