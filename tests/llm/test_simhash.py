"""Tests for SimHash fingerprints and their connected components against brute-force reference implementations."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.comparison import rows_of
from tests.llm.corpus import (
    LONG_TEXT,
    make_numbered_documents,
    make_edge_case_documents,
    prose,
    read_sample_table,
)
from tillhouse.llm.queries import simhash_components
from tillhouse.llm.simhash import build_hamming_edges, find_near_duplicates, simhash


def fingerprint(text: str, shingle_words: int = 3) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    offsets = range(max(len(words) - shingle_words + 1, 1 if words else 0))
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + shingle_words]).encode(), 42)
        for i in offsets
    ]
    hashes = np.array(hashes, np.uint64)
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * (hashes >> np.uint64(bit) & np.uint64(1)).sum() > len(hashes)
    )


def components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    groups = {node: {node} for node in nodes}
    for src, dst in edges:
        if groups[src] is not groups[dst]:
            merged = groups[src] | groups[dst]
            groups |= dict.fromkeys(merged, merged)
    return {node: min(group) for node, group in groups.items()}


def brute_force_hamming_pairs(fingerprints: dict, max_distance: int) -> list[tuple]:
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]


def run_hamming_links(
    spark, fingerprints: set[int], max_distance: int, page_size: int
) -> tuple[list[int], list[tuple]]:
    signed = np.array(sorted(fingerprints), np.uint64).view(np.int64)
    df = spark.createDataFrame(pa.table({"fingerprint": signed}))
    return signed.tolist(), rows_of(build_hamming_edges(df, max_distance, page_size))


@pytest.mark.parametrize("shingle_words", [1, 3, 5])
def test_fingerprints_match_reference(spark, shingle_words):
    texts = [
        "",
        " \v",
        "One",
        "a  B",
        "a b c d",
        "a a a a a b",
        "ÉCOLE İ x\x1cy\fz\x85w\r\nK",
        LONG_TEXT,
    ]
    result = rows_of(
        make_numbered_documents(spark, texts).select(
            "doc_id", simhash(F.col("text"), shingle_words)
        )
    )
    assert [value % 2**64 for _, value in result] == [
        fingerprint(text, shingle_words) for text in texts
    ]


@pytest.mark.parametrize(
    ("max_distance", "page_size"),
    [(0, 512), (1, 512), (2, 3), (3, 3), (3, 512), (6, 5)],
)
def test_hamming_index_components_match_brute_force(
    spark, as_at_scale, max_distance, page_size
):
    rng = random.Random(max_distance)
    fingerprints = {0, 2**63, 2**64 - 1}
    for _ in range(120):
        value = rng.getrandbits(64)
        for _ in range(4):
            value ^= sum(
                1 << bit
                for bit in rng.sample(range(64), max_distance + rng.randint(0, 1))
            )
            fingerprints.add(value)
    fingerprints |= {
        rng.getrandbits(18) << shift for shift in (0, 23) for _ in range(100)
    }
    nodes, edges = run_hamming_links(spark, fingerprints, max_distance, page_size)
    assert components(nodes, edges) == components(
        nodes, brute_force_hamming_pairs(dict(zip(nodes, nodes)), max_distance)
    )


def test_dense_cluster_is_connected_without_enumerating_all_pairs(spark):
    nodes, edges = run_hamming_links(spark, set(range(2**11)), 3, 512)
    assert set(components(nodes, edges).values()) == {0}
    assert len(edges) < 10 * len(nodes)


def test_edge_case_rows_are_grouped_by_text_not_id(spark):
    result = rows_of(find_near_duplicates(make_edge_case_documents(spark)))
    assert [row for row in result if row[1] == 0] == [(1, 0, 1), (2, 0, 1), (3, 0, 1)]
    nonblank_components = [
        (doc_id, component) for doc_id, value, component in result if value
    ]
    assert sorted(nonblank_components, key=repr) == [
        (-8, -8),
        (4, 4),
        (5, 5),
        (5, 5),
        (5, 5),
        (None, 5),
        (None, None),
    ]


def test_near_duplicate_shares_component_with_original(spark, as_at_scale):
    original = prose(1, 5000)
    docs = make_numbered_documents(
        spark, [prose(2, 5000), original.upper(), original + " more", *[original] * 20]
    )
    assert [row[2] for row in rows_of(find_near_duplicates(docs))] == [0] + [1] * 22


def test_empty_input_returns_no_rows(spark):
    assert rows_of(find_near_duplicates(make_numbered_documents(spark, []))) == []


def test_query_matches_brute_force(spark, sample):
    fingerprints = {
        row["doc_id"]: fingerprint(row["text"])
        for row in read_sample_table(sample).to_pylist()
    }
    component_ids = components(fingerprints, brute_force_hamming_pairs(fingerprints, 3))
    expected = [
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in sorted(fingerprints.items())
    ]
    assert rows_of(simhash_components(spark, sample)) == expected
