"""Tests for line deduplication against a reference SQL query and hand-computed cases."""

import random
import re

import pytest

from tests.comparison import assert_tables_equal, rows_of, run_sql
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_numbered_documents,
    make_edge_case_documents,
    prose,
    read_sample_table,
)
from tillhouse.datasets.definitions import load_definition
from tillhouse.llm.line_dedup import remove_repeated_lines
from tillhouse.llm.queries import texts_without_repeats
from tillhouse.runtime.workspace import materialize


def cut(spark, *texts: str, window: int = 3) -> list[str]:
    """Return the texts after line deduplication, with "|" representing a newline in both input and output."""
    result = remove_repeated_lines(
        make_numbered_documents(spark, (text.replace("|", "\n") for text in texts)),
        window,
    )
    return [
        text.replace("\n", "|") for _, text in rows_of(result.select("doc_id", "text"))
    ]


def test_removes_later_occurrences_and_keeps_repeats_shorter_than_window(spark):
    cases = {
        "a|b|c|d": "a|b|c|d",
        "x|a|b|c|d|y|b|c|d": "x|y",
        "a|b|z|c|d": "a|b|z|c|d",
        "p|q|r|s|p|q|r": "p|q|r|s",
        "| a\r||b|\t|c||e": "||e",
        "ab|c|d": "ab|c|d",
        "k|k|k|k|k": "k",
    }
    assert cut(spark, *cases) == list(cases.values())


def test_window_size_is_configurable_and_must_be_positive(spark):
    assert cut(spark, "a|b", "b|c|a", window=1) == ["a|b", "c"]
    with pytest.raises(ValueError, match="must be positive"):
        cut(spark, window=0)


def test_merges_overlapping_and_adjacent_windows_into_spans(spark):
    docs = make_numbered_documents(
        spark, ["\n".join("abcd-efg"), "\n".join("xabcdefgyabc")]
    )
    [row] = remove_repeated_lines(docs).where("doc_id = 1").collect()
    assert (row.n_lines, row.removed_lines, row.removed_spans) == (
        12,
        10,
        [(1, 8), (9, 12)],
    )


def test_low_cardinality_lines_match_reference_sql(spark, as_at_scale):
    rng = random.Random(1)
    texts = (
        "\n".join(rng.choices([*"aaaabcdef", " a", ""], k=rng.randint(0, 12)))
        for _ in range(400)
    )
    docs = make_numbered_documents(spark, texts)
    columns = (
        "doc_id",
        "n_lines",
        "removed_lines",
        "size(removed_spans) AS removed_spans",
        "text",
    )
    expected = run_sql(
        load_definition("texts_without_repeats"), documents=docs.toArrow()
    )
    assert_tables_equal(remove_repeated_lines(docs).selectExpr(*columns), expected)


def test_edge_cases_remove_lines_only_from_duplicate_with_null_id(spark):
    result = rows_of(
        remove_repeated_lines(make_edge_case_documents(spark)).select("doc_id", "text")
    )
    expected = [
        (doc_id, "" if (doc_id, text) == (None, prose(5)) else text or "")
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert sorted(result, key=repr) == sorted(expected, key=repr)
    assert rows_of(remove_repeated_lines(make_numbered_documents(spark, []))) == []


def test_removes_all_duplicate_spans_from_long_document(spark):
    unique_lines = [str(number) for number in range(50_000)]
    assert cut(spark, "a|b|c", "|a|b|c|".join(unique_lines)) == [
        "a|b|c",
        "|".join(unique_lines),
    ]


def test_query_plans_contain_no_python_udfs(spark, written_plans):
    materialize(
        remove_repeated_lines(make_numbered_documents(spark, [prose(1)])), "cut"
    )
    assert len(written_plans) == 4
    assert not re.search("Python|Pandas|Arrow", "".join(written_plans))


def test_query_matches_reference_sql(spark, sample):
    expected = run_sql(
        load_definition("texts_without_repeats"), documents=read_sample_table(sample)
    )
    assert_tables_equal(texts_without_repeats(spark, sample), expected)
