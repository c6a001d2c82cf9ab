"""Test exact deduplication against its reference SQL, including under hash collisions."""

import random

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_tables_equal, rows_of, run_sql
from tests.llm.corpus import (
    LONG_TEXT,
    documents,
    make_numbered_documents,
    make_edge_case_documents,
    read_sample_table,
)
from tillhouse.datasets.definitions import load_definition
from tillhouse.llm.exact_dedup import drop_exact_duplicates, exact_duplicates, sha256
from tillhouse.llm.queries import exact_copies


@pytest.mark.parametrize("digest", [sha256, F.length], ids=["sound", "colliding"])
def test_deduplicates_only_identical_content_across_partitions_and_salts(
    spark, as_at_scale, digest
):
    texts = random.Random(1).choices(
        ["hot"] * 6 + ["Hot", "hot ", "hop", "", None, "é", "é"], k=500
    )
    docs = make_numbered_documents(
        spark, [*texts, "one", LONG_TEXT + "a", LONG_TEXT + "b", LONG_TEXT + "a"]
    )
    expected = run_sql(
        load_definition("exact_copies"), documents=docs.toArrow()
    ).drop_columns("text_sha256")
    assert_tables_equal(exact_duplicates(docs, 3, digest).drop("digest"), expected)
    retained_ids = expected.filter(expected["kept"])["doc_id"].to_pylist()
    assert_tables_equal(
        drop_exact_duplicates(docs, 3, digest),
        docs.filter(F.col("doc_id").isin(retained_ids)),
    )


def test_groups_edge_case_rows_as_documented(spark):
    assert rows_of(
        exact_duplicates(make_edge_case_documents(spark)).drop("digest")
    ) == [
        (-8, -8, 1, True),
        (1, 2, 2, False),
        (2, 2, 2, True),
        (3, 3, 1, True),
        (4, 4, 1, True),
        (5, 5, 1, True),
        (5, 5, 3, True),
        (None, 5, 3, False),
        (None, None, 1, True),
    ]


def test_keeps_one_unmodified_row_per_text(spark):
    rows = [
        (1, "", "a"),
        (2, None, "a"),
        (3, "x", "a"),
        (3, "x", "b"),
        (3, "x", "b"),
        (None, "x", "c"),
    ]
    assert rows_of(drop_exact_duplicates(documents(spark, rows))) == [
        (2, None, "a"),
        (3, "x", "b"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows_of(exact_duplicates(make_numbered_documents(spark, []))) == []


def test_partial_aggregation_on_content_precedes_each_shuffle(spark, capsys):
    drop_exact_duplicates(make_numbered_documents(spark, "ab")).explain()
    plan_nodes = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "Aggregate" in line or "Exchange" in line
    ]
    assert ["Exchange" in node for node in plan_nodes] == [
        False,
        True,
        False,
        False,
        True,
        False,
    ]
    assert all("content#" in node for node in plan_nodes)
    assert ["salt#" in node for node in plan_nodes] == [False] * 3 + [True] * 3


def test_exact_copies_query_matches_reference_sql(spark, sample):
    assert_tables_equal(
        exact_copies(spark, sample),
        run_sql(load_definition("exact_copies"), documents=read_sample_table(sample)),
    )
