"""Shard assignment using a consistent-hash ring with virtual nodes and bounded loads.

A key is assigned to the first virtual node clockwise from its hash whose shard has spare capacity
(Mirrokni, Thorup and Zadimoghaddam, "Consistent Hashing with Bounded Loads", 2018). Keys are
assigned in ring order. All keys on the arc between two nodes share a probe sequence, so overflow
is computed from per-arc counts and the rows are shuffled only once.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.rows import (
    quoted_col,
    pack_rows,
    sequence_block_id,
    unpack_rows,
    with_sequence_ids,
)
from tillhouse.runtime.workspace import materialize


@dataclass(frozen=True)
class Ring:
    """A hash ring: virtual node `positions` in clockwise order, with each node's shard in `owners`."""

    positions: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, shards: int, virtual_nodes: int) -> "Ring":
        """Build a ring in which each shard's node positions are independent of the shard count."""
        node_keys = (
            f"{shard}/{node}".encode()
            for shard in range(shards)
            for node in range(virtual_nodes)
        )
        positions = np.fromiter(map(xxhash.xxh64_intdigest, node_keys), np.uint64).view(
            np.int64
        )
        order = positions.argsort(kind="stable")
        return cls(positions[order], order // virtual_nodes)


def assign_shards(
    df: DataFrame,
    shards: int,
    key_col: str = "doc_id",
    virtual_nodes: int = 512,
    slack: float = 0.0,
) -> DataFrame:
    """Add a zero-based `shard` id and a `slot`, the row's contiguous zero-based index within that shard.

    Total capacity is `1 + slack` times the row count, split evenly across shards. With no slack,
    shard sizes differ by at most one. With slack, fewer rows move when shards or rows are added.

    Every row gets a unique slot regardless of its content. Null keys share a hash, and rows with
    the same key overflow like any others, in an order determined by their content. Empty input
    returns an empty result. Input columns named `shard` or `slot` are replaced.
    """
    if shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "shards and virtual_nodes must be positive, and slack must not be negative"
        )
    ring = Ring.of(shards, virtual_nodes)
    hashed_df = pack_rows(df, position=F.xxhash64(quoted_col(key_col).cast("string")))
    sequenced_df = materialize(
        with_sequence_ids(
            hashed_df, "position", F.xxhash64(F.col("row").cast("string"))
        ),
        "ring",
    )
    runs = _collect_arc_runs(sequenced_df, ring)
    capacities = shard_capacities(sum(count for _, _, count in runs), shards, slack)
    assignments = np.array(
        list(_assign_runs_to_shards(runs, ring, capacities)), np.int64
    ).reshape(-1, 3)

    @F.arrow_udf("shard int, slot long")
    def lookup_assignment(sequence_ids: pa.Array) -> pa.Array:
        ids = sequence_ids.to_numpy()
        first_id, shard, first_slot = assignments[
            assignments[:, 0].searchsorted(ids, "right") - 1
        ].T
        columns = [shard.astype(np.int32), first_slot + ids - first_id]
        return pa.StructArray.from_arrays(columns, ["shard", "slot"])

    assigned_df = sequenced_df.withColumn("seat", lookup_assignment("ticket"))
    return unpack_rows(
        assigned_df, {"shard": F.col("seat.shard"), "slot": F.col("seat.slot")}
    )


def write_shards(assigned_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard, with a sorted slot range in each file. The path must not exist."""
    sorted_df = assigned_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def shard_capacities(row_count: int, shards: int, slack: float) -> list[int]:
    """Return the maximum row count for each shard."""
    base_capacity, remainder = divmod(row_count + math.ceil(row_count * slack), shards)
    return [base_capacity + (shard < remainder) for shard in range(shards)]


def _collect_arc_runs(
    sequenced_df: DataFrame, ring: Ring
) -> list[tuple[int, int, int]]:
    """Collect (first sequence id, successor node, row count) for each run of consecutive ids on an arc.

    The result is bounded by one run per virtual node plus one per partition, regardless of row count.
    """

    @F.arrow_udf("long")
    def find_successor(positions: pa.Array) -> pa.Array:
        return pa.array(ring.positions.searchsorted(positions.to_numpy()))

    runs_df = sequenced_df.groupBy(
        sequence_block_id(), find_successor("position").alias("node")
    ).agg(F.min("ticket").alias("first"), F.count("*").alias("rows"))
    return sorted(map(tuple, runs_df.select("first", "node", "rows").collect()))


def _assign_runs_to_shards(
    runs: list[tuple[int, int, int]], ring: Ring, capacities: list[int]
) -> Iterator[tuple[int, int, int]]:
    """Yield (first sequence id, shard, first slot) for each range of rows assigned to a single shard."""
    owners = ring.owners.tolist()
    loads = [0] * len(capacities)
    node = 0
    for sequence_id, successor, remaining in runs:
        # A full shard stays full, so nodes skipped by an earlier run can be skipped again.
        node = max(node, successor)
        while remaining:
            shard = owners[node % len(owners)]
            if assigned_count := min(remaining, capacities[shard] - loads[shard]):
                yield sequence_id, shard, loads[shard]
                loads[shard] += assigned_count
                sequence_id += assigned_count
                remaining -= assigned_count
            else:
                node += 1
