"""Tests that operators preserve extra input columns regardless of their names."""

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import make_numbered_documents
from tillhouse.llm.bpe import decode_tokens
from tillhouse.llm.exact_dedup import drop_exact_duplicates
from tillhouse.llm.line_dedup import remove_repeated_lines
from tillhouse.llm.mixing import mix_sources
from tillhouse.llm.recipe import source_weights, tokenizer_path
from tillhouse.llm.rows import pack_rows, unpack_rows
from tillhouse.llm.sharding import assign_shards
from tillhouse.llm.simhash import drop_near_duplicates

OPERATORS = {
    "exact_dedup": drop_exact_duplicates,
    "near_dedup": drop_near_duplicates,
    "line_dedup": remove_repeated_lines,
    "sharding": lambda docs: assign_shards(docs, 2),
    "mixing": lambda docs: mix_sources(docs, source_weights(docs)),
    "decoding": lambda docs: decode_tokens(
        docs.withColumn("token_ids", F.lit([64])), tokenizer_path()
    ),
}


@pytest.fixture
def docs(spark):
    return make_numbered_documents(spark, ["a"]).selectExpr(
        "*", "1 AS note", "2 AS Note", "3 AS note"
    )


@pytest.mark.parametrize("operator", OPERATORS)
def test_preserves_extra_columns_with_duplicate_names(docs, operator):
    result = OPERATORS[operator](docs)
    notes = [
        (name, value)
        for name, value in zip(result.columns, result.first())
        if name.lower() == "note"
    ]
    assert notes == [("note", 1), ("Note", 2), ("note", 3)]


def test_output_column_replaces_all_columns_with_same_name(docs):
    result = unpack_rows(pack_rows(docs), {"NOTE": F.lit(4)})
    assert list(zip(result.columns, result.first())) == [
        ("doc_id", 0),
        ("text", "a"),
        ("source", "web"),
        ("NOTE", 4),
    ]
