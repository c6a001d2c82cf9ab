"""Exact deduplication and distinct counts over an entire stream, backed by Spark's state store.

`dropDuplicates` would shuffle every duplicate of a hot key to one task. A streaming aggregation
combines duplicates before the shuffle, and treats a value as new if it has only one batch timestamp.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.sources.summary_table import SummaryTable
from tillhouse.streaming.batches import computed_once


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears."""
    return _aggregate(stream, stream.columns).filter("is_new").drop("is_new")


def totals_and_members(
    stream: DataFrame, keys: Sequence[str], distinct_column: str, *aggregates: Column
) -> DataFrame:
    """Track each group's running `aggregates` and distinct values of `distinct_column`, including null.

    Each distinct value has its own state row, so a large group is spread across all partitions.
    Pass micro-batches of the result to `upsert_totals`.
    """
    exploded = stream.withColumn("is_member", F.explode(F.lit([False, True])))
    return _aggregate(
        exploded,
        [
            *keys,
            "is_member",
            F.when(F.col("is_member"), F.col(distinct_column)).alias("member"),
        ],
        *aggregates,
    )


def upsert_totals(table: SummaryTable, updates: DataFrame, batch: int) -> None:
    """Upsert the totals and distinct count (`members`) of each group changed by a micro-batch."""
    total_columns = [
        name for name in table.schema.names if name not in (*table.keys, "members")
    ]
    changed_groups = updates.groupBy(*table.keys).agg(
        F.expr("count_if(is_member AND is_new) AS members"),
        *(
            F.expr(f"max({name}) FILTER (WHERE NOT is_member) AS {name}")
            for name in total_columns
        ),
    )
    with computed_once(changed_groups):
        previous_counts = table.read(matching=changed_groups).select(
            *table.keys, "members"
        )
        merged_totals = (
            changed_groups.unionByName(previous_counts, allowMissingColumns=True)
            .groupBy(*table.keys)
            .agg(
                F.sum("members").alias("members"),
                *(F.max(name).alias(name) for name in total_columns),
            )
        )
        table.upsert(merged_totals, batch)


def _aggregate(
    stream: DataFrame, keys: Sequence[Column | str], *aggregates: Column
) -> DataFrame:
    """Aggregate by `keys`, setting `is_new` for groups seen in only one micro-batch.

    In a stream, `current_timestamp` is the micro-batch timestamp, which stays the same on replay.
    """
    timestamped = stream.withColumn("batch_time", F.current_timestamp())
    return timestamped.groupBy(*keys).agg(
        F.expr("min(batch_time) = max(batch_time) AS is_new"), *aggregates
    )
