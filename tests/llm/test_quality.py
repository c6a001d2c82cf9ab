"""Tests for boosted trees and the quality classifier on held-out documents. Low-quality texts are synthetic."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import parquet

from tests.comparison import rows_of, sorted_column_values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_numbered_documents,
    make_edge_case_documents,
    prose,
    read_sample_table,
)
from tillhouse.llm import quality
from tillhouse.llm.boosting import fit_forest
from tillhouse.llm.queries import quality_scores
from tillhouse.llm.text_statistics import STATISTICS, text_statistics


def make_low_quality_text(seed: int) -> str:
    return prose(seed).replace(" ", "$$$ ") if seed % 4 == 1 else "spam " * (50 + seed)


def labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, quality int")


@pytest.fixture(scope="module")
def model(spark):
    docs = make_numbered_documents(
        spark,
        (
            make_low_quality_text(seed) if seed % 2 else prose(seed)
            for seed in range(80)
        ),
    )
    return quality.fit_quality_model(
        docs, labels(spark, ((seed, 1 - seed % 2) for seed in range(80)))
    )


def test_forest_learns_feature_interaction():
    features = np.random.default_rng(1).normal(size=(4000, 4))
    targets = (features[:, 0] * features[:, 1] > 0).astype(float)
    forest = fit_forest(features[:3000], targets[:3000])
    assert (
        (forest.probabilities(features[3000:]) >= 0.5) == targets[3000:]
    ).mean() > 0.95


def test_vectorized_traversal_matches_recursive_traversal():
    features = np.random.default_rng(2).integers(0, 6, (200, 5)).astype(float)
    forest = fit_forest(
        features, (features.sum(axis=1) % 3 == 0).astype(float), trees=7, depth=3
    )

    def predict_tree(row: np.ndarray, tree: int, node: int = 0) -> float:
        if node >= 7:
            return forest.leaves[tree, node - 7]
        goes_left = row[forest.features[tree, node]] <= forest.thresholds[tree, node]
        return predict_tree(row, tree, 2 * node + (1 if goes_left else 2))

    margins = np.array(
        [
            forest.prior + sum(predict_tree(row, tree) for tree in range(7))
            for row in features
        ]
    )
    assert forest.probabilities(features) == pytest.approx(1 / (1 + np.exp(-margins)))


def test_text_statistics_match_hand_computed_values():
    actual = dict(
        zip(STATISTICS, text_statistics(b"Go go go.\n\nGo go go.\n#1"), strict=True)
    )
    expected = {
        "distinct_words": 3 / 7,
        "commonest_word": 4 / 7,
        "doubled_words": 2 / 7,
        "distinct_pairs": 4 / 6,
    }
    expected |= {
        "distinct_lines": 2 / 3,
        "finished_lines": 2 / 3,
        "symbols": 1 / 23,
        "upper_case": 2 / 23,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


def test_drops_low_quality_documents_even_with_clean_prefix(spark, model):
    docs = make_numbered_documents(
        spark,
        [
            prose(100),
            make_low_quality_text(101),
            make_low_quality_text(103),
            prose(104) + make_low_quality_text(103) * 300,
        ],
    )
    assert sorted_column_values(quality.drop_low_quality(docs, model), "doc_id") == [0]


def test_scores_all_edge_case_rows_using_text_only(spark, model):
    scored = rows_of(
        quality.score_quality(make_edge_case_documents(spark), model).select(
            "text", "score", "predicted"
        )
    )
    assert len(scored) == len(EDGE_CASE_ROWS)
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, score, predicted in scored
    )
    assert len({score for text, score, _ in scored if not (text or "").strip()}) == 1
    assert len({score for text, score, _ in scored if text == prose(5)}) == 1
    assert (
        rows_of(quality.score_quality(make_numbered_documents(spark, []), model)) == []
    )


def test_invalid_labels_yield_uninformative_model(spark):
    invalid_labels_df = labels(
        spark, [(None, 1), (1, None), (2, 7), (5, 0), (5, 1), (99, 0)]
    )
    model = quality.fit_quality_model(
        make_edge_case_documents(spark), invalid_labels_df
    )
    assert set(
        rows_of(
            quality.score_quality(make_edge_case_documents(spark), model).select(
                "score", "predicted"
            )
        )
    ) == {(0.5, 1)}


def test_training_sample_is_capped_despite_duplicate_ids(spark, monkeypatch):
    monkeypatch.setattr(quality, "fit_forest", lambda features, targets: features.shape)
    docs = make_numbered_documents(spark, map(prose, range(300)))
    shape = quality.fit_quality_model(
        docs.union(docs), labels(spark, ((n, n % 2) for n in range(300))), 20
    )
    assert shape == (20, len(STATISTICS))


def test_held_out_accuracy_meets_threshold_without_label_leakage(
    spark, sample, tmp_path
):
    result = rows_of(quality_scores(spark, sample))
    held_out = {
        doc_id: predicted for doc_id, is_held_out, _, predicted in result if is_held_out
    }
    assert set(held_out) == {
        row[0] for row in result if zlib.crc32(str(row[0]).encode()) % 3 == 1
    }
    true_labels = read_sample_table(sample, "labels").to_pylist()
    assert (
        np.mean(
            [
                held_out[row["doc_id"]] == row["quality"]
                for row in true_labels
                if row["doc_id"] in held_out
            ]
        )
        >= 0.97
    )

    flipped_labels = [
        row | {"quality": row["quality"] ^ (row["doc_id"] in held_out)}
        for row in true_labels
    ]
    parquet.write_table(
        pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet"
    )
    parquet.write_table(read_sample_table(sample), tmp_path / "documents.parquet")
    assert rows_of(quality_scores(spark, str(tmp_path))) == result
