"""Tests for source mix targets and Pareto sampling against reference implementations."""

import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.comparison import rows_of
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_numbered_documents,
    make_edge_case_documents,
    read_sample_table,
)
from tillhouse.llm.mixing import MixConfig, mix_sources, plan_mix, word_count
from tillhouse.llm.queries import source_mix

WEIGHTS = {
    "hot": 1.0,
    "small": 5.0,
    "middle": 2.0,
    None: 0.7,
    "absent": 9.0,
    "banned": 0.0,
}


@pytest.fixture
def weights(spark):
    return spark.createDataFrame(list(WEIGHTS.items()), "source string, weight double")


@pytest.fixture
def docs(spark):
    rng = random.Random(1)
    sources = rng.choices(
        ["hot", "small", "middle", None, "banned", "unlisted"],
        [12, 1, 8, 3, 1, 1],
        k=1500,
    )
    return documents(
        spark,
        (
            (n, "w " * int(rng.lognormvariate(3, 1.2)), name)
            for n, name in enumerate(sources)
        ),
    )


def reference_targets(sizes: dict, weights: dict, budget: float) -> dict:
    capped: dict = {}
    while True:
        active_weights = {
            name: weights[name]
            for name in sizes
            if name not in capped and weights.get(name)
        }
        remaining = budget * sum(sizes.values()) - sum(capped.values())
        shares = {
            name: remaining * weight / sum(active_weights.values())
            for name, weight in active_weights.items()
        }
        newly_capped = {
            name: 2 * sizes[name]
            for name, share in shares.items()
            if share > 2 * sizes[name]
        }
        if not newly_capped:
            return dict.fromkeys(sizes, 0) | shares | capped
        capped |= newly_capped


def reference_pareto_copies(
    source_pdf: pd.DataFrame, length_bias: float, trial: int
) -> np.ndarray:
    sizes = source_pdf["size"].to_numpy(float)
    draws = source_pdf[f"draw_{trial}"].to_numpy()
    full_copies, remainder = divmod(source_pdf.target.iloc[0], sizes.sum())
    low, high = 0.0, 1.0
    for _ in range(100):
        probs = np.minimum((low + high) / 2 * sizes**length_bias, 1)
        low, high = (
            ((low + high) / 2, high)
            if probs @ sizes < remainder
            else (low, (low + high) / 2)
        )
    candidates = np.flatnonzero((probs > 0) & (probs < 1))
    ranks = (
        draws[candidates]
        / (1 - draws[candidates])
        / (probs[candidates] / (1 - probs[candidates]))
    )
    copies = full_copies + (probs == 1)
    copies[candidates[ranks.argsort()[: round(probs[candidates].sum())]]] += 1
    return copies


@pytest.mark.parametrize(
    ("budget", "length_bias"), [(1.0, 1.0), (0.4, 0.0), (9.0, 0.5)]
)
def test_targets_and_samples_match_reference(
    as_at_scale, docs, weights, budget, length_bias
):
    plan_df = plan_mix(
        docs, weights, MixConfig(budget, length_bias=length_bias, trials=3, seed=7)
    )
    hashes = (
        F.xxhash64(F.xxhash64(F.lit(7), "doc_id", "text"), F.lit(trial))
        for trial in range(3)
    )
    draws = {
        f"draw_{trial}": (F.shiftrightunsigned(bits, 12) + 0.5) / 2.0**52
        for trial, bits in enumerate(hashes)
    }
    result = plan_df.withColumns(draws).toArrow().to_pandas()
    sources = {
        rows.source.iloc[0]: rows for _, rows in result.groupby("source", dropna=False)
    }
    targets = reference_targets(
        {name: rows["size"].sum() for name, rows in sources.items()}, WEIGHTS, budget
    )
    for name, rows in sources.items():
        assert set(rows.source_size) == {rows["size"].sum()}
        assert rows.target.unique() == pytest.approx([targets[name]])
        samples = (
            reference_pareto_copies(rows, length_bias, trial) for trial in range(3)
        )
        best_sample = min(
            samples, key=lambda copies: abs(copies @ rows["size"] - targets[name])
        )
        assert rows.copies.tolist() == best_sample.tolist()


def test_mix_matches_planned_copies_regardless_of_partitioning(docs, weights):
    planned = Counter(
        {
            row[:3]: row[3]
            for row in rows_of(plan_mix(docs, weights).select(*docs.columns, "copies"))
        }
    )
    assert set(planned.values()) == {0, 1, 2}
    assert Counter(rows_of(mix_sources(docs.repartition(5), weights))) == planned


def test_word_count_splits_on_ascii_whitespace_only(spark):
    counts_df = make_numbered_documents(
        spark, ["", " \t\n\v\f\r", "a b\x1cc", " a\vb\fc "]
    ).select("doc_id", word_count("text"))
    assert [count for _, count in rows_of(counts_df)] == [0, 0, 1, 3]


def test_plan_covers_edge_cases_and_treats_duplicates_identically(spark):
    weights = spark.createDataFrame(
        [("web", 1), ("web", 1), (None, 1), ("books", None)],
        "source string, weight int",
    )
    plan_df = plan_mix(
        make_edge_case_documents(spark), weights, MixConfig(budget=0.003)
    )
    result = rows_of(plan_df.select("doc_id", "source", "size", "copies", "taken"))
    assert len(result) == len(EDGE_CASE_ROWS) == len(set(result)) + 1
    assert all(
        0 <= copies <= 2 and taken == size * copies
        for _, _, size, copies, taken in result
    )
    assert [row[2] for row in result[1:5]] == [0, 0, 0, 200_000]
    assert {copies for _, source, _, copies, _ in result if source == "books"} == {0}


@pytest.mark.parametrize("rows", [[], [(1, None, "hot")]], ids=["no_rows", "no_words"])
def test_empty_corpus_yields_no_samples(spark, weights, rows):
    assert rows_of(
        plan_mix(documents(spark, rows), weights).select("target", "copies")
    ) == [(0.0, 0)] * len(rows)


def test_query_meets_each_source_target_within_tolerance(spark, sample):
    result = source_mix(spark, sample).toArrow().to_pandas()
    assert dict(zip(result.doc_id, result["size"])) == {
        row["doc_id"]: len(row["text"].encode().split())
        for row in read_sample_table(sample).to_pylist()
    }
    sizes = result.groupby("source")["size"].sum().to_dict()
    targets = reference_targets(
        sizes,
        {name: (3, 1, 2)[index % 3] for index, name in enumerate(sorted(sizes))},
        1.5,
    )
    for name, rows in result.groupby("source"):
        assert rows.target.unique() == pytest.approx([targets[name]])
        assert abs(rows.taken.sum() - targets[name]) < min(
            rows["size"].max(), 0.02 * targets[name]
        )
        assert (rows.taken <= 2 * rows["size"]).all()
