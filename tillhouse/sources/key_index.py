"""An index of a fact table's order ids, so that duplicate checks scale with the size of the load.

The index is a catalog table, bucketed and sorted by order id, with one partition per segment.
A new load starts as an empty level-0 segment, which marks its ids as present only in the fact
table. Segments of one level are merged into one at the next level, keeping the segment count low.
An id may appear in several segments, so an interrupted merge is safe.
"""

from collections.abc import Collection
from dataclasses import dataclass
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.runtime.catalog import (
    add_partition,
    create_table,
    describe,
    drop_partitions,
    partitions,
    write_bucketed,
)
from tillhouse.runtime.workspace import unique_name


class Segment(NamedTuple):
    """One partition of the index. At level 0, `label` is a load id."""

    level: int
    label: str

    def __str__(self) -> str:
        return f"{self.level}-{self.label}"


@dataclass(frozen=True)
class KeyIndex:
    """A handle to the index table `name`, stored at `location`."""

    spark: SparkSession
    name: str
    location: str

    def create(self, num_buckets: int, load_ids: Collection[str]) -> None:
        """Atomically create the index, with a level-0 segment for each existing load."""
        new_index = (
            KeyIndex(self.spark, unique_name(self.name), self.location)
            if load_ids
            else self
        )
        layout = f"PARTITIONED BY (segment) CLUSTERED BY (order_id) SORTED BY (order_id) INTO {num_buckets:d} BUCKETS"
        create_table(
            self.spark,
            new_index.name,
            "order_id string, segment string",
            layout,
            self.location,
        )
        for load_id in load_ids:
            new_index.add(Segment(0, load_id))
        if load_ids:
            self.spark.sql(
                "ALTER TABLE IDENTIFIER(?) RENAME TO IDENTIFIER(?)",
                [new_index.name, self.name],
            )

    def buckets(self) -> int:
        return int(describe(self.spark, self.name)["Num Buckets"])

    def segments(self) -> set[Segment]:
        name_parts = (name.partition("-") for name in partitions(self.spark, self.name))
        return {Segment(int(level), label) for level, _, label in name_parts}

    def read(self, segments: Collection[Segment]) -> DataFrame:
        return (
            self.spark.table(self.name)
            .filter(F.col("segment").isin(*map(str, segments)))
            .select("order_id")
        )

    def write(self, ids: DataFrame, level: int) -> Segment:
        """Write the distinct ids to a new segment, which is not visible until registered with `add`."""
        segment = Segment(level, uuid4().hex)
        buckets = self.buckets()
        writer = (
            ids.distinct()
            .repartition(buckets, "order_id")
            .write.bucketBy(buckets, "order_id")
            .sortBy("order_id")
        )
        write_bucketed(
            self.spark, writer, f"{self.location}/segment={segment}", beside=self.name
        )
        return segment

    def add(self, segment: Segment, replacing: Collection[Segment] = ()) -> None:
        add_partition(self.spark, self.name, "segment", str(segment))
        drop_partitions(self.spark, self.name, "segment", list(map(str, replacing)))
