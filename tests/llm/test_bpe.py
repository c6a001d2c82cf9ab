"""Test BPE encoding and decoding against the tokenizers library, including edge cases at chunk boundaries."""

import json
import random
from hashlib import sha256
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from tests.comparison import rows_of
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_numbered_documents,
    make_edge_case_documents,
    prose,
    read_sample_table,
    with_conflicting_columns,
)
from tillhouse.llm.bpe import decode_tokens, encode_texts
from tillhouse.llm.queries import token_digests
from tillhouse.llm.recipe import tokenizer_path
from tillhouse.llm.vocabulary import load_vocabulary

# Fragments with context-dependent tokenization: contractions, whitespace, repeated and multi-byte characters.
FRAGMENTS = [
    "'",
    "s",
    "ll",
    "re",
    " ",
    "  ",
    "\n",
    "　",
    "a",
    "the",
    "7",
    "=",
    "é",
    "語",
    "\U0001f600",
]
FRAGMENTS += ["<|endoftext|>", "<|", "endoftext", "|>"]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path())


def reference_encode(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("leaf_chars", [7, 301])
def test_chunked_encoding_matches_full_text_encoding(spark, library, leaf_chars):
    rng = random.Random(leaf_chars)
    patterns = ("a", "=", "\n", "語", "'s", "01")
    texts = [
        prose(1, 300),
        *(prefix + pattern * 1501 for pattern in patterns for prefix in ("", " x")),
    ]
    for _ in range(30):
        texts.append(
            "".join(
                rng.choice(FRAGMENTS) * rng.choice([1] * 20 + [2, 3, 70])
                for _ in range(250)
            )
        )
    actual = rows_of(
        encode_texts(
            make_numbered_documents(spark, texts), tokenizer_path(), leaf_chars
        )
    )
    assert actual == [
        (doc_id, reference_encode(library, text)) for doc_id, text in enumerate(texts)
    ]


def test_merge_window_expands_over_long_character_run(spark, library):
    text = "x" + "\n" * 1_100_001 + "y"
    actual = rows_of(
        encode_texts(make_numbered_documents(spark, [text]), tokenizer_path(), 500_000)
    )
    assert actual == [(0, reference_encode(library, text))]


def test_fast_encoder_matches_reference_character_classes(library):
    code_points = (
        code_point
        for code_point in range(0, 0x20000, 3)
        if not 0xD800 <= code_point < 0xE000
    )
    text = "".join(
        f"{chr(code_point)}'s " for code_point in [*range(256), *code_points]
    )
    assert load_vocabulary(tokenizer_path()).fast.encode(text) == reference_encode(
        library, text
    )


def test_edge_case_rows_round_trip(spark, library):
    encoded_df = encode_texts(
        make_edge_case_documents(spark), tokenizer_path(), leaf_chars=500
    )
    actual = rows_of(
        decode_tokens(encoded_df.selectExpr("*", "token_ids AS kept"), tokenizer_path())
    )
    expected = [
        (doc_id, reference_encode(library, text), text or "")
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_decoding_arbitrary_ids_matches_reference(spark, library):
    rng = random.Random(1)
    id_lists = [
        None,
        [],
        [None, -1, 50_256, 50_257, 64],
        *([rng.randrange(300) for _ in range(9)] for _ in range(300)),
    ]
    df = with_conflicting_columns(
        spark.createDataFrame(list(enumerate(id_lists)), "number int, ids array<int>")
    )
    decoded_df = decode_tokens(df, tokenizer_path(), "ids", "content").select(
        "number", "content"
    )
    valid_ids = (
        [token for token in ids or [] if token is not None and token >= 0]
        for ids in id_lists
    )
    assert rows_of(decoded_df) == [
        (n, library.decode(ids, skip_special_tokens=False))
        for n, ids in enumerate(valid_ids)
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        rows_of(
            decode_tokens(
                encode_texts(make_numbered_documents(spark, []), tokenizer_path()),
                tokenizer_path(),
            )
        )
        == []
    )


def test_rejects_tokenizer_incompatible_with_chunked_encoding(tmp_path):
    config = json.loads(Path(tokenizer_path()).read_text(encoding="utf-8")) | {
        "normalizer": {"type": "Lowercase"}
    }
    (tmp_path / "lowering.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="not a plain byte-level"):
        load_vocabulary(str(tmp_path / "lowering.json"))


def test_token_digests_query_matches_reference(spark, sample, library):
    expected = []
    for row in read_sample_table(sample).to_pylist():
        ids = reference_encode(library, row["text"])
        texts = (
            ",".join(map(str, ids)),
            library.decode(ids, skip_special_tokens=False),
        )
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(sha256(text.encode()).hexdigest() for text in texts),
            )
        )
    assert rows_of(token_digests(spark, sample)) == sorted(expected)
