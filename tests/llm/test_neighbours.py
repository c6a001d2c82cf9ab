"""Tests for graph-based approximate nearest neighbour search against a brute-force baseline."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import rows_of, sorted_column_values
from tests.llm.corpus import read_sample_table, with_conflicting_columns
from tillhouse.llm.graph_index import robust_prune
from tillhouse.llm.neighbours import build_index, nearest_neighbours
from tillhouse.llm.queries import embedding_neighbours

SCHEMA = "vec_id long, embedding array<double>"


def check_and_compute_recall(results: list[tuple], vectors: np.ndarray) -> float:
    """Validate ranks and scores, then return recall@5 against exact cosine similarity search."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = []
    for query_id in range(0, len(vectors), 50):
        similarities = (unit_vectors * unit_vectors[query_id]).sum(axis=1)
        expected_ids = [
            vec_id
            for vec_id in np.argsort(-similarities, kind="stable")
            if vec_id != query_id
        ][:5]
        _, ranks, ids, scores = zip(*(row for row in results if row[0] == query_id))
        assert ranks == (1, 2, 3, 4, 5) and query_id not in ids
        assert list(ids) == sorted(
            set(ids), key=lambda vec_id: (-similarities[vec_id], vec_id)
        )
        assert scores == pytest.approx(similarities[list(ids)], abs=1e-14)
        hits += [vec_id in ids for vec_id in expected_ids]
    return np.mean(hits)


@pytest.mark.parametrize(("alpha", "kept"), [(1.0, [1, 3, 5]), (1.2, [1, 3, 4])])
def test_pruning_drops_occluded_neighbours_and_higher_alpha_keeps_long_edges(
    alpha, kept
):
    angles = np.radians([0, 5, 7, -20, 80])
    points = np.column_stack([np.cos(angles), np.sin(angles)]).astype(np.float32)
    candidates = np.array([[4, 2, 1, 1, 0, 3, 5]])
    assert robust_prune(points, np.array([0]), candidates, 3, alpha).tolist() == [kept]


def test_recall_across_shards_and_blocks_with_many_duplicates(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(6000, 32)) * rng.uniform(0.1, 10, (6000, 1))
    vectors[::3] = vectors[0]
    vectors[1::7] = (
        vectors[1]
        + rng.normal(size=vectors[1::7].shape) * np.abs(vectors[1]).mean() / 20
    )
    df = spark.createDataFrame(
        pa.table({"vec_id": np.arange(6000), "embedding": list(vectors)})
    )
    index = build_index(df, shard_rows=2000)
    assert sorted_column_values(
        index.nodes.selectExpr("explode(ids) AS id"), "id"
    ) == list(range(6000))
    assert (
        max(
            sorted_column_values(
                index.nodes.selectExpr("size(edges) AS edges"), "edges"
            )
        )
        <= 33
    )
    assert (
        check_and_compute_recall(
            rows_of(
                nearest_neighbours(index, df.filter("vec_id % 50 = 0"), block_rows=50)
            ),
            vectors,
        )
        >= 0.97
    )


def test_ignores_invalid_rows_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(0, [1.0, 0.0])] * 2 + [
        (3, [2.0, 0.0]),
        (1, [1e300, 0.0]),
        (2, [-1e-300, 0.0]),
        (2, [0.0, 5.0]),
    ]
    rows += [
        (None, [1.0, 0.0]),
        (4, [1.0, 0.0, 0.0]),
        *enumerate(invalid_vectors, start=5),
    ]
    vectors_df = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    queries_df = vectors_df.filter("vec_id IS NULL OR vec_id NOT IN (1, 3)")
    assert rows_of(
        nearest_neighbours(build_index(vectors_df, shard_rows=5), queries_df)
    ) == [
        (0, 1, 1, 1.0),
        (0, 2, 3, 1.0),
        (0, 3, 2, 0.0),
        (2, 1, 0, 0.0),
        (2, 2, 1, 0.0),
        (2, 3, 3, 0.0),
    ]


def test_id_with_mixed_dimension_vectors_is_returned_once_with_best_score(spark):
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0, 0.0]),
        (1, [0.0, 1.0]),
        (1, [2.0, 0.0, 0.0]),
        (2, [-1.0, 0.0]),
    ]
    vectors_df = spark.createDataFrame(rows, SCHEMA)
    neighbours_df = nearest_neighbours(
        build_index(vectors_df), vectors_df.filter("vec_id = 0"), k=2
    )
    assert rows_of(neighbours_df) == [(0, 1, 1, 1.0), (0, 2, 2, -1.0)]


def test_empty_index_or_queries_return_no_rows(spark):
    empty_df, single_row_df = (
        spark.createDataFrame(rows, SCHEMA) for rows in ([], [(1, [1.0])])
    )
    assert rows_of(nearest_neighbours(build_index(empty_df), single_row_df)) == []
    assert rows_of(nearest_neighbours(build_index(single_row_df), empty_df)) == []


def test_query_meets_recall_threshold(spark, data_root):
    sample_dir = str(data_root / "sf0.1")
    vectors = np.array(
        read_sample_table(sample_dir, "embeddings")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    assert (
        check_and_compute_recall(
            rows_of(embedding_neighbours(spark, sample_dir)), vectors
        )
        >= 0.97
    )
