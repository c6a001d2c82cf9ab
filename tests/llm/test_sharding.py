"""Tests that consistent hashing matches sequential assignment, balances load and moves few keys on resharding."""

import zlib
from collections import Counter

import pytest
import xxhash
from pyarrow import parquet
from pyspark.sql import functions as F

from tests.comparison import rows_of, sorted_column_values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_numbered_documents,
    make_edge_case_documents,
    read_sample_table,
)
from tillhouse.llm.queries import document_shards
from tillhouse.llm.sharding import Ring, assign_shards, shard_capacities, write_shards


def reference_shard_assignments(
    keys: range, num_shards: int, virtual_nodes: int, slack: float
) -> list[tuple]:
    def hash_key(key: int) -> int:
        return int.from_bytes(xxhash.xxh64_digest(str(key).encode(), 42), signed=True)

    ring = Ring.of(num_shards, virtual_nodes)
    capacities = shard_capacities(len(keys), num_shards, slack)
    loads = Counter()
    assignments = []
    for key in sorted(keys, key=hash_key):
        start = int((ring.positions < hash_key(key)).sum())
        probe_order = [*ring.owners[start:], *ring.owners[:start]]
        shard = next(shard for shard in probe_order if loads[shard] < capacities[shard])
        assignments.append((key, shard, loads[shard]))
        loads[shard] += 1
    return sorted(assignments)


def assert_balanced_and_contiguous(assignments: list[tuple], num_shards: int) -> None:
    loads = [
        sum(shard == shard_id for shard, _ in assignments)
        for shard_id in range(num_shards)
    ]
    assert max(loads) - min(loads) <= 1
    assert sorted(assignments) == [
        (shard, slot) for shard, load in enumerate(loads) for slot in range(load)
    ]


@pytest.mark.parametrize(("virtual_nodes", "slack"), [(1, 0.0), (16, 0.0), (3, 0.2)])
def test_keys_overflow_to_next_available_shard_on_ring(
    spark, as_at_scale, virtual_nodes, slack
):
    sharded_df = assign_shards(spark.range(1003), 7, "id", virtual_nodes, slack)
    assert rows_of(sharded_df) == reference_shard_assignments(
        range(1003), 7, virtual_nodes, slack
    )


def test_adding_shard_reassigns_near_minimal_fraction_of_keys(spark):
    before, after = (
        rows_of(assign_shards(spark.range(20_000), num_shards, "id").drop("slot"))
        for num_shards in (8, 9)
    )
    assert len(set(after) - set(before)) < 20_000 * (1 / 9 + 0.05)


def test_hot_key_is_distributed_across_shards_and_tasks(spark, as_at_scale):
    sharded_df = assign_shards(
        spark.range(6000).selectExpr("if(id % 2 = 0, NULL, id) AS doc_id", "id"), 8
    )
    assert_balanced_and_contiguous(rows_of(sharded_df.select("shard", "slot")), 8)
    assert (
        max(
            sorted_column_values(
                sharded_df.groupBy(F.input_file_name()).count(), "count"
            )
        )
        < 6000 / 4
    )


def test_assigns_slots_to_all_edge_case_rows_and_preserves_columns(spark):
    docs = make_edge_case_documents(spark)
    sharded_df = assign_shards(docs, 16)
    assert_balanced_and_contiguous(rows_of(sharded_df.select("shard", "slot")), 16)
    assert sharded_df.count() == len(EDGE_CASE_ROWS)
    assert rows_of(sharded_df.drop("shard", "slot")) == rows_of(docs.drop("shard"))


def test_empty_input_returns_no_rows_and_zero_shards_raises(spark):
    assert rows_of(assign_shards(make_numbered_documents(spark, []), 8)) == []
    with pytest.raises(ValueError, match="must be positive"):
        assign_shards(make_numbered_documents(spark, []), 0)


def test_written_shards_are_sorted_by_slot(spark, as_at_scale, tmp_path):
    write_shards(assign_shards(spark.range(300), 3, "id"), f"{tmp_path}/shards")
    for shard in range(3):
        files = sorted((tmp_path / f"shards/shard={shard}").glob("*.parquet"))
        assert [
            slot
            for file in files
            for slot in parquet.read_table(file)["slot"].to_pylist()
        ] == list(range(100))


def test_query_returns_metadata_and_shard_for_every_document(spark, sample):
    result = rows_of(document_shards(spark, sample))
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_sample_table(sample).to_pylist()
    }
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "rows")
        for doc_id, text in sorted(texts.items())
    ]
    assert [row[:4] for row in result] == expected
    assert_balanced_and_contiguous([row[4:6] for row in result], 8)


def test_query_computes_metadata_from_sharded_output(spark, sample, monkeypatch):
    def assign_shards_and_corrupt_text(docs, num_shards):
        assert docs.columns == read_sample_table(sample).column_names
        # Simulate data corruption during sharding.
        return assign_shards(docs, num_shards).withColumn("text", F.lit("lost"))

    monkeypatch.setattr(
        "tillhouse.llm.queries.assign_shards", assign_shards_and_corrupt_text
    )
    assert set(
        rows_of(document_shards(spark, sample).select("size", "text_crc32"))
    ) == {(5, zlib.crc32(b"lost"))}
