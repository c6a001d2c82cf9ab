"""The fact table: an external Parquet table in the catalog, with one partition per load.

A load is staged in its directory and becomes visible only when its partition is added. That step
is atomic, so readers never see a partial load, and a retry can tell whether it was committed.
"""

from collections.abc import Collection, Sequence
from concurrent.futures import Future
from contextlib import AbstractContextManager
from dataclasses import replace
from functools import reduce
from itertools import count
from threading import Lock
from typing import NamedTuple
from zlib import crc32

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.operators.lookups import Lookup, fits_broadcast
from tillhouse.operators.primary_key import (
    BatchKeys,
    first_per_new_order,
    find_existing_rows,
)
from tillhouse.operators.sieves import Sieve
from tillhouse.runtime import catalog, folders
from tillhouse.runtime.folders import (
    validate_path_segment,
    make_folder,
    read_parquet,
    write_once,
    write_parquet,
)
from tillhouse.runtime.locks import release_abandoned_lock, table_lock
from tillhouse.runtime.workspace import scratch_folder, unique_name
from tillhouse.schemas import FACT_COLUMNS, FACT_SCHEMA
from tillhouse.sources.key_index import KeyIndex, Segment

# Number of key index segments at one level that triggers a merge into a single segment at the next.
SEGMENTS_PER_LEVEL = 8
# Unindexed loads are scanned directly for order ids up to this total size. Loads below it are eligible for compaction.
SMALL_LOAD_BYTES = 256 * 2**20


class Claim(NamedTuple):
    """Order `ids` guaranteed to be in the table once an in-flight load commits."""

    load_id: str
    ids: DataFrame

    @classmethod
    def of(cls, candidates_df: DataFrame, load_id: str) -> "Claim | None":
        """Build the claim for an `append_new` of these rows. None if any lacks a `source_file`, as it is never inserted."""
        return (
            cls(load_id, candidates_df.select("order_id"))
            if candidates_df.filter("source_file IS NULL").isEmpty()
            else None
        )


class KeyCheck(NamedTuple):
    """The result of a key lookup: `taken` holds the ids in `batch` that exist in the `seen` key index segments.

    `doubtful` holds the batch's ids, including duplicates, except those known to be both new and unique.
    """

    batch: BatchKeys
    seen: set[Segment]
    taken: DataFrame
    doubtful: DataFrame

    def new_orders(self, candidates_df: DataFrame) -> DataFrame:
        """Apply `first_per_new_order` to the batch's rows. For a large batch, only possible duplicates are shuffled."""
        if self.batch.is_small:
            return first_per_new_order(candidates_df, self.taken)
        # The batch's ids exclude null, so add it twice to treat it as a duplicate key.
        null_keys_df = candidates_df.sparkSession.range(2, numPartitions=1).selectExpr(
            "string(NULL)"
        )
        keys_df = self.doubtful.union(self.taken).union(null_keys_df)
        conflicts_df, unique_df = Sieve.of_repeats(keys_df, "order_id").split(
            candidates_df, "order_id"
        )
        return unique_df.filter("source_file IS NOT NULL").unionByName(
            first_per_new_order(conflicts_df, self.taken)
        )


class FactTable:
    """A handle to a table created by `FactTable.create`."""

    def __init__(self, spark: SparkSession, name: str):
        details = catalog.describe(spark, name)
        self.spark = spark
        self.name = name
        self.location = details["Location"]
        self.buckets = int(details.get("Num Buckets", 0))
        # The index name includes a hash of the table location, so a recreated table never inherits a stale index.
        self.keys = KeyIndex(
            spark,
            f"{name}_keys_{crc32(self.location.encode()):08x}",
            f"{self.location}_keys",
        )
        self._indexing = Lock()

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        name: str,
        root: str,
        buckets: int | None = None,
        reset: bool = False,
    ) -> "FactTable":
        """Open the table, creating it in a new directory under `root` if it does not exist.

        Each load is bucketed by customer and sorted by order date. `buckets` defaults to one per
        core, and 0 disables bucketing and sorting. `reset` drops an existing table first and by
        default keeps its bucket count. The old data files are left for manual cleanup.
        """
        if reset and spark.catalog.tableExists(name):
            old_table = cls(spark, name)
            buckets = old_table.buckets if buckets is None else buckets
            for table in (name, old_table.keys.name):
                spark.sql("DROP TABLE IF EXISTS IDENTIFIER(?)", [table])
        cores = spark.sparkContext.defaultParallelism
        if not spark.catalog.tableExists(name):
            buckets = cores if buckets is None else buckets
            bucket_clause = (
                f"CLUSTERED BY (customer_id) SORTED BY (order_date) INTO {buckets:d} BUCKETS"
                if buckets
                else ""
            )
            location = folders.qualify_path(spark, f"{root}/{unique_name('fact')}")
            catalog.create_table(
                spark,
                name,
                FACT_SCHEMA,
                f"PARTITIONED BY (load_id string) {bucket_clause}",
                location,
            )
        table = cls(spark, name)
        if not spark.catalog.tableExists(table.keys.name):
            table.keys.create(table.buckets or cores, table.loads())
        return table

    def read(self, *load_ids: str) -> DataFrame:
        """Read the declared columns of the given loads, or of all loads if none is given."""
        return self.with_load_ids(*load_ids).drop("load_id")

    def with_load_ids(self, *load_ids: str) -> DataFrame:
        """Like `read`, but include the `load_id` column."""
        df = self.spark.table(self.name)
        return df.filter(F.col("load_id").isin(*load_ids)) if load_ids else df

    def with_sources(self, load_ids: Collection[str]) -> DataFrame:
        """Read the given loads with their `source_file` (null if not recorded) and `load_id` columns."""
        df = read_parquet(
            self.spark,
            f"{FACT_SCHEMA}, source_file string",
            *map(self._current_folder, load_ids),
        )
        return df.withColumn(
            "load_id",
            F.regexp_extract("_metadata.file_path", "/load_id=([^/]*)/[^/]*$", 1),
        )

    def loads(self) -> set[str]:
        """Return the ids of all loads visible to readers."""
        return catalog.partitions(self.spark, self.name)

    def has_load(self, load_id: str) -> bool:
        """Return whether the load was committed, even if it has since been compacted."""
        is_visible = catalog.partitions(self.spark, self.name, load_id=load_id)
        return bool(is_visible) or folders.exists(
            self.spark, self._note("absorbed", load_id)
        )

    def written_by(self, load_id: str, *extra_columns: str) -> DataFrame:
        """Read the rows a load wrote directly from its files. `extra_columns` are additional DDL column definitions."""
        return read_parquet(
            self.spark, ", ".join([FACT_SCHEMA, *extra_columns]), self._folder(load_id)
        )

    def locked(self, holder: str) -> AbstractContextManager:
        """Return a context manager that holds the table's exclusive write lock."""
        return table_lock(self.spark, self.name, holder)

    def append(self, rows: DataFrame, load_id: str) -> None:
        """Append the rows without deduplication, unless this load is already committed.

        Columns are resolved by name. Extra columns, such as `source_file`, are stored in the load's
        files and can be read with `written_by`, but are not part of the table schema.
        """
        if not self.has_load(load_id):
            self._stage(rows, load_id)
            self._publish(load_id)

    def check_keys(
        self, rows: DataFrame, load_id: str, path: str, ahead: Sequence[Future] = ()
    ) -> KeyCheck:
        """Find the rows' order ids that already exist and write them to `path`. Requires no lock or prior cleaning.

        `ahead` holds a future `Claim` (or None) for each load this one will wait for. Claimed ids count as existing.
        """
        batch = BatchKeys.of(rows)
        # Prevent concurrent loads from redundantly indexing the same segments.
        with self._indexing:
            checked_segments = self._merged_segments(
                load_id, index_all=not batch.is_small
            )
        indexed_segments = (
            set()
            if batch.is_small
            else {segment for segment in checked_segments if segment.level}
        )
        existing_keys_df = self._stored_among(
            checked_segments - indexed_segments, batch
        )
        if claims := [claim for future in ahead if (claim := future.result())]:
            existing_keys_df = existing_keys_df.union(
                batch.find_in(reduce(DataFrame.union, (claim.ids for claim in claims)))
            )
            checked_segments = checked_segments | {
                Segment(0, claim.load_id) for claim in claims
            }
        if not indexed_segments:
            return KeyCheck(
                batch,
                checked_segments,
                write_parquet(existing_keys_df, path),
                batch.ids,
            )
        conflicts_df = write_parquet(
            self._contested(indexed_segments, batch, existing_keys_df), path
        )
        # A row with copy = 2 also represents the first occurrence, so emit its id twice.
        conflict_keys_df = conflicts_df.selectExpr(
            "explode(array_repeat(order_id, copy)) AS order_id"
        )
        return KeyCheck(
            batch,
            checked_segments,
            conflicts_df.filter("is_taken").select("order_id"),
            conflict_keys_df,
        )

    def append_new(
        self,
        candidates_df: DataFrame,
        load_id: str,
        key_check: KeyCheck | None = None,
        after: Future | None = None,
    ) -> None:
        """Insert orders not yet in the table, taking each from the first `source_file` that contains it.

        Safe for concurrent loads: keys are checked outside the lock, unless `key_check` already
        covers them, and rechecked under the lock only against segments added since. If `after`
        is given, the load commits only once that future has completed.
        """
        if self.has_load(load_id):
            release_abandoned_lock(self.spark, self.name, load_id)
            return
        with scratch_folder(self.spark, "taken") as scratch_dir:
            key_check = key_check or self.check_keys(
                candidates_df, load_id, scratch_dir
            )
            self._stage(key_check.new_orders(candidates_df), load_id)
        if after:
            after.result()
        with self.locked(load_id):
            if new_segments := self._segments(without=key_check.seen):
                self._give_way(
                    load_id, candidates_df.schema, new_segments, key_check.batch
                )
            self._publish(load_id)

    def merge(self, orders: DataFrame, load_id: str) -> DataFrame:
        """Upsert `orders` (one row per order), replacing all stored rows with the same order id.

        New rows are appended before the old ones are deleted, so a failure in between loses no
        data and a rerun completes the merge. Only loads that contain a replaced row are
        rewritten. Returns the `order_id` and `load_id` of the replaced rows.
        """
        with self.locked(load_id):
            self.append(orders, load_id)
            other_loads_df = (
                self.with_load_ids()
                .filter(F.col("load_id") != load_id)
                .select("order_id", "load_id")
            )
            replaced_df = write_once(
                find_existing_rows(other_loads_df, self.written_by(load_id)),
                self._note("replaced", load_id),
            )
            self._remove(replaced_df)
        return replaced_df

    def delete(self, rows: DataFrame) -> None:
        """Delete stored rows matching `rows` on `load_id` and all its other columns. The caller must hold the lock."""
        self._remove(rows)
        segments = self.keys.segments()
        level = max([1, *(segment.level for segment in segments)])
        self.keys.add(
            self.keys.write(self.read().select("order_id"), level), replacing=segments
        )

    def compact(self, load_id: str) -> None:
        """Compact all small loads into one. Replaying a compacted load is still a no-op.

        The new load is committed before the old ones are dropped. A failure in between leaves
        duplicate rows until a rerun with the same id completes the compaction.
        """
        with self.locked(load_id):
            small_loads = [
                (load,)
                for load in self.loads()
                if self._size([load]) < SMALL_LOAD_BYTES
            ]
            selected_df = write_once(
                self.spark.createDataFrame(small_loads, "load_id string"),
                self._note("chosen", load_id),
            )
            source_load_ids = [load for (load,) in selected_df.collect()]
            self.append(
                self.with_sources(self.loads() & {*source_load_ids})
                .drop("load_id")
                .hint("rebalance"),
                load_id,
            )
            for load in source_load_ids:
                make_folder(self.spark, self._note("absorbed", load))
            catalog.drop_partitions(self.spark, self.name, "load_id", source_load_ids)

    def _segments(self, without: Collection[Segment] = ()) -> set[Segment]:
        """Return the key index segments not in `without`, skipping those of loads that failed before committing."""
        segments = self.keys.segments().difference(without)
        return {
            segment
            for segment in segments
            if segment.level or self.has_load(segment.label)
        }

    def _merged_segments(self, holder: str, index_all: bool) -> set[Segment]:
        """Merge every index level that is due for it and return the resulting segments."""
        segments = self._segments()
        for level in count():
            level_segments = {segment for segment in segments if segment.level == level}
            load_ids = [segment.label for segment in level_segments if level == 0]
            if len(level_segments) < SEGMENTS_PER_LEVEL and not (
                load_ids and (index_all or self._size(load_ids) > SMALL_LOAD_BYTES)
            ):
                return segments
            keys_df = (
                self.read(*load_ids).select("order_id")
                if load_ids
                else self.keys.read(level_segments)
            )
            merged_segment = self.keys.write(keys_df, level + 1)
            with self.locked(holder):
                if level_segments <= self.keys.segments():
                    self.keys.add(merged_segment, replacing=level_segments)
            segments = self._segments()

    def _stored_among(
        self, segments: Collection[Segment], batch: BatchKeys
    ) -> DataFrame:
        """Return the batch's ids that exist in the given segments."""
        match_dfs = [batch.ids.limit(0)]
        if load_ids := [segment.label for segment in segments if segment.level == 0]:
            match_dfs.append(batch.find_in(self.read(*load_ids).select("order_id")))
        if indexed_segments := [segment for segment in segments if segment.level]:
            match_dfs.append(
                batch.find_in(self.keys.read(indexed_segments), self.keys.buckets())
            )
        return reduce(DataFrame.union, match_dfs)

    def _contested(
        self, indexed_segments: Collection[Segment], batch: BatchKeys, taken: DataFrame
    ) -> DataFrame:
        """Return the batch's ids that are duplicated within it, exist in the given segments or appear in `taken`.

        A large batch's ids are already grouped for the index join, so finding duplicates needs no extra pass.
        """
        indexed_keys_df = self.keys.read(indexed_segments).withColumn(
            "is_taken", F.lit(True)
        )
        conflicts_df = batch.find_in(
            indexed_keys_df, self.keys.buckets(), "right"
        ).filter("is_taken OR copy = 2")
        return conflicts_df.unionByName(
            taken.selectExpr("order_id", "true AS is_taken", "1 AS copy")
        )

    def _remove(self, deletes_df: DataFrame) -> None:
        """Rewrite each affected load without the given rows and point its partition at the new location."""
        affected_load_ids = [
            row.load_id for row in deletes_df.select("load_id").distinct().collect()
        ]
        if not affected_load_ids:
            return
        rewrite_dir = f"{self.location}/{unique_name('rewritten')}"
        lookup = Lookup.of(deletes_df)
        remaining_df = lookup.join(
            self.with_sources(affected_load_ids), deletes_df.columns, "anti"
        )
        self._write(
            remaining_df,
            rewrite_dir,
            "load_id",
            is_clustered=fits_broadcast(lookup.size_bytes),
        )
        for load_id in affected_load_ids:
            make_folder(self.spark, f"{rewrite_dir}/load_id={load_id}")
            self.spark.sql(
                "ALTER TABLE IDENTIFIER(?) PARTITION (load_id = ?) SET LOCATION ?",
                [self.name, load_id, f"{rewrite_dir}/load_id={load_id}"],
            )

    def _folder(self, load_id: str) -> str:
        return f"{self.location}/load_id={validate_path_segment(load_id)}"

    def _current_folder(self, load_id: str) -> str:
        return catalog.describe(self.spark, self.name, load_id=load_id)["Location"]

    def _note(self, kind: str, load_id: str) -> str:
        return f"{self.location}/_{kind}/{validate_path_segment(load_id)}"

    def _size(self, load_ids: Collection[str]) -> int:
        return sum(
            folders.size_bytes(self.spark, self._folder(load_id))
            for load_id in load_ids
        )

    def _stage(self, rows: DataFrame, load_id: str) -> None:
        """Write the load's directory, overwriting any output from an incomplete earlier attempt."""
        extra_columns = [name for name in rows.columns if name not in FACT_COLUMNS]
        self._write(rows.select(*FACT_COLUMNS, *extra_columns), self._folder(load_id))

    def _write(
        self, rows: DataFrame, path: str, *partition_by: str, is_clustered: bool = False
    ) -> None:
        if self.buckets:
            writer = clustered_write(
                rows, self.buckets, is_clustered=is_clustered
            ).partitionBy(*partition_by)
            catalog.write_bucketed(self.spark, writer, path, beside=self.name)
        else:
            rows.write.mode("overwrite").partitionBy(*partition_by).parquet(path)

    def _publish(self, load_id: str) -> None:
        self.keys.add(Segment(0, load_id))
        catalog.add_partition(self.spark, self.name, "load_id", load_id)

    def _give_way(
        self,
        load_id: str,
        schema: StructType,
        new_segments: Collection[Segment],
        batch: BatchKeys,
    ) -> None:
        """Drop staged orders that concurrent loads have committed since the key check."""
        staged_df = read_parquet(self.spark, schema, self._folder(load_id))
        existing_keys_df = self._stored_among(
            new_segments, replace(batch, ids=staged_df.select("order_id"))
        )
        with scratch_folder(self.spark, "contested") as scratch_dir:
            conflicts_df = write_parquet(existing_keys_df, f"{scratch_dir}/lost")
            if not conflicts_df.isEmpty():
                self._stage(
                    write_parquet(
                        staged_df.join(conflicts_df, "order_id", "anti"),
                        f"{scratch_dir}/kept",
                    ),
                    load_id,
                )


def clustered_write(
    rows: DataFrame,
    buckets: int,
    key: str = "customer_id",
    sort_column: str = "order_date",
    is_clustered: bool = False,
) -> DataFrameWriter:
    """Return a writer that buckets the rows by `key` and sorts each file by `sort_column`.

    The rows are computed once and shuffled by bucket. Rebalancing then splits each bucket across
    tasks according to its size, even if a single customer dominates it. Set `is_clustered` to skip
    the shuffle for input read directly from files with this layout.
    """
    if not is_clustered:
        rows = rows.hint("rebalance", buckets, key)
    return rows.write.bucketBy(buckets, key).sortBy(sort_column)


def fact_table_load(
    rows: DataFrame, name: str, root: str, load_id: str, reset: bool = False
) -> FactTable:
    """Append fact rows to the named table, creating it bucketed if needed. `reset` recreates it with the same layout."""
    table = FactTable.create(rows.sparkSession, name, root, reset=reset)
    table.append(rows, load_id)
    return table
