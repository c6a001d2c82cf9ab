"""Enforce the fact table's primary key, `order_id`, across files and loads, keeping each order's first load."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby, takewhile

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.measures import MONEY_TOTAL_TYPE, zero_if_null, sum_or_zero
from tillhouse.operators.lookups import fits_broadcast, estimate_broadcast_bytes
from tillhouse.operators.ordering import first_per_key
from tillhouse.operators.sieves import Sieve
from tillhouse.runtime.workspace import materialize
from tillhouse.schemas import FACT_COLUMNS

# A batch's IDs are covered by at most _RANGES ranges, one per distinct prefix at a length chosen from _PREFIX_LENGTHS.
_RANGES = 32
_PREFIX_LENGTHS = range(25)
# IDs that differ only in this many trailing characters always share a range.
_SERIAL_DIGITS = 3


@dataclass(frozen=True)
class BatchKeys:
    """A batch's order `ids`, their estimated broadcast size, and the sorted key `ranges` that cover them."""

    ids: DataFrame
    size_bytes: int
    ranges: Sequence[tuple[str, str]]

    @classmethod
    def of(cls, batch: DataFrame) -> "BatchKeys":
        """Compute the size and key ranges of the batch's IDs in one pass.

        A padded or lowercase ID gets its own range instead of widening another.
        """
        ids = batch.select("order_id").filter("order_id IS NOT NULL")
        stem_stats = ids.groupBy(
            F.expr(f"left(order_id, length(order_id) - {_SERIAL_DIGITS}) AS stem")
        ).agg(
            F.min("order_id").alias("low"),
            F.max("order_id").alias("high"),
            estimate_broadcast_bytes(ids).alias("bytes"),
        )
        # The prefix count never decreases with length, so the limit cannot truncate any length
        # before the first one that exceeds _RANGES.
        prefix_stats = (
            stem_stats.withColumn(
                "length", F.expr(f"explode(sequence(0, {_PREFIX_LENGTHS[-1]}))")
            )
            .groupBy("length", F.expr("left(stem, length)"))
            .agg(
                *map(
                    F.expr,
                    ("min(low) AS low", "max(high) AS high", "sum(bytes) AS bytes"),
                )
            )
            .orderBy("length")
            .limit(_RANGES * len(_PREFIX_LENGTHS) + 1)
        )
        prefix_groups = (
            list(group)
            for _, group in groupby(
                prefix_stats.collect(), lambda prefix: prefix.length
            )
        )
        finest_group = max(
            takewhile(lambda group: len(group) <= _RANGES, prefix_groups),
            key=len,
            default=[],
        )
        return cls(
            ids,
            sum(prefix.bytes for prefix in finest_group),
            sorted((prefix.low, prefix.high) for prefix in finest_group),
        )

    @property
    def is_small(self) -> bool:
        return fits_broadcast(self.size_bytes)

    def near(self, existing: DataFrame) -> DataFrame:
        """Filter rows to the batch's key ranges, letting Parquet skip pages outside them."""
        return existing.filter(
            _range_predicate(self.ranges) if self.ranges else "false"
        )

    def find_in(
        self, existing: DataFrame, num_buckets: int = 0, how: str = "semi"
    ) -> DataFrame:
        """Return the distinct rows of `existing` whose order ID is in the batch.

        Existing rows are not shuffled if the IDs are small enough to broadcast, or if the rows are
        bucketed by order ID into `num_buckets` buckets, in which case they are assumed to be distinct.
        A `right` join returns every ID, matched or not, as `copy` 1, and IDs duplicated in the batch
        also as `copy` 2.
        """
        if self.is_small and how == "semi":
            return (
                self.near(existing)
                .join(F.broadcast(self.ids), "order_id", "semi")
                .distinct()
            )
        ids = self.ids.distinct() if how == "semi" else _first_two_copies(self.ids)
        if num_buckets:
            return self.near(existing).join(
                ids.repartition(num_buckets, "order_id").hint("merge"), "order_id", how
            )
        return self.near(existing).distinct().join(ids.hint("merge"), "order_id", how)


def new_keys_only(
    batch: DataFrame, fact: DataFrame, key: str = "order_id"
) -> DataFrame:
    """Return the batch rows whose key is not in the fact table.

    The batch is materialized once, and only rows whose key may already exist go through the anti join.
    """
    batch = materialize(batch, "batch")
    fact_keys, batch_keys = (
        rows.select(F.col(key).cast("string").alias("order_id"))
        for rows in (fact, batch)
    )
    existing_keys = materialize(
        find_existing_rows(fact_keys, batch_keys).toDF("taken_key"), "taken"
    )
    possible_matches, new_rows = Sieve.of(existing_keys, "taken_key").split(
        batch, F.col(key).cast("string")
    )
    return new_rows.unionByName(
        possible_matches.join(
            existing_keys, F.col(key).cast("string") == F.col("taken_key"), "anti"
        )
    )


def find_existing_rows(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the distinct rows of `existing`, a narrow projection of the fact table, whose order ID is in `batch`."""
    return BatchKeys.of(batch).find_in(existing)


def first_per_new_order(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the row from the first `source_file` for each order that is not in `existing`.

    Existing IDs get a null `source_file` that sorts first, so one shuffle both deduplicates the
    incoming rows and excludes existing orders.
    """
    candidates = incoming.unionByName(
        existing.select("order_id"), allowMissingColumns=True
    )
    return first_per_key(
        candidates, ["order_id"], [F.asc_nulls_first("source_file")]
    ).filter("source_file IS NOT NULL")


def first_loaded_rows(fact: DataFrame) -> DataFrame:
    """Return the earliest loaded row for each order, breaking ties by the remaining columns in schema order."""
    tiebreakers = [
        name for name in FACT_COLUMNS if name not in ("order_id", "processed_timestamp")
    ]
    return first_per_key(fact, ["order_id"], ["processed_timestamp", *tiebreakers])


def repair_keys(fact: DataFrame) -> DataFrame:
    """Deduplicate to one row per order, adding the count and revenue of the removed duplicates."""
    duplicate_totals = (
        fact.groupBy("order_id")
        .agg(
            F.count("*").alias("stored_rows"),
            sum_or_zero("revenue").alias("stored_revenue"),
        )
        .filter("stored_rows > 1")
    )
    return (
        first_loaded_rows(fact)
        .join(duplicate_totals, "order_id", "left")
        .select(
            *FACT_COLUMNS,
            zero_if_null(F.col("stored_rows") - 1).alias("removed_rows"),
            zero_if_null(F.col("stored_revenue") - zero_if_null("revenue"))
            .cast(MONEY_TOTAL_TYPE)
            .alias("removed_revenue"),
        )
    )


def _first_two_copies(ids: DataFrame) -> DataFrame:
    """Keep up to two rows per order ID, numbered by `copy`.

    Spark also applies the limit before the shuffle, so a hot key shuffles only two rows per task.
    """
    copy_number = F.row_number().over(
        Window.partitionBy("order_id").orderBy("order_id")
    )
    return ids.withColumn("copy", copy_number).filter("copy <= 2")


def _range_predicate(ranges: Sequence[tuple[str, str]]) -> str:
    """Build a SQL predicate that binary-searches the sorted ranges."""
    low, high = (
        f"string(X'{bound.encode().hex()}')"
        for bound in (ranges[0][0], max(high for _, high in ranges))
    )
    bounds_sql = f"order_id >= {low} AND order_id <= {high}"
    middle = len(ranges) // 2
    return (
        f"{bounds_sql} AND ({_range_predicate(ranges[:middle])} OR {_range_predicate(ranges[middle:])})"
        if middle
        else bounds_sql
    )
