"""Distributed byte-level BPE encoding and decoding.

Long texts are recursively bisected into chunks, ignoring word boundaries. The chunks are shuffled,
encoded in parallel and merged pairwise. Each merge re-encodes a window of tokens around the chunk
boundary, doubling the window until the tokens at both ends match the original encodings.

This check is sufficient because pre-tokenizer splits depend only on a few nearby bytes, and within
a pre-token, a token sequence is correct if every adjacent pair is the encoding of its own bytes.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

from tillhouse.llm.rows import quoted_col, project, replace_column, text_or_empty
from tillhouse.llm.vocabulary import load_vocabulary

_TOKEN_IDS_TYPE = ArrayType(IntegerType())
# Special tokens aside, a pre-tokenizer split depends on four characters on each side, of up to four bytes each.
_SPLIT_CONTEXT_BYTES = 16


def encode_texts(
    docs: DataFrame,
    tokenizer_path: str,
    leaf_chars: int = 32_768,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's `doc_id` and `token_ids`, identical to tokenizing the full text in one call.

    No special tokens are added, but those present in the text map to their IDs. `leaf_chars` sets
    the maximum chunk size and affects only parallelism. Null and empty texts produce no tokens.
    Document IDs may be null or duplicated, and duplicate rows are preserved. Empty input returns
    an empty result, and other columns are ignored.
    """
    if not 1 <= leaf_chars <= 500_000:
        raise ValueError("leaf_chars must be from 1 to 500,000")
    vocabulary = load_vocabulary(tokenizer_path)
    broadcast = docs.sparkSession.sparkContext.broadcast
    encoder = broadcast(vocabulary.fast)
    margin = 2 * (vocabulary.longest_special + _SPLIT_CONTEXT_BYTES) + 1
    merger = EncodingMerger(broadcast(vocabulary.general), vocabulary.spellings, margin)

    def encode(texts: pa.Array) -> pa.Array:
        return _to_arrow_lists(
            [
                encoder.value.encode_to_numpy(text, allowed_special="all")
                for text in texts.to_pylist()
            ]
        )

    def merge_chunks(batch: pa.Array) -> pa.Array:
        return _to_arrow_lists(
            [
                merger.concatenate([chunk.values.to_numpy() for chunk in doc.values])
                for doc in batch
            ]
        )

    texts = project(docs, doc_id=quoted_col(id_col), text=text_or_empty(text_col))
    is_short = F.octet_length("text") <= leaf_chars
    short_docs = replace_column(
        texts.filter(is_short), "text", encode, "token_ids", _TOKEN_IDS_TYPE
    )
    chunks_by_doc = (
        replace_column(
            _split_into_chunks(texts.filter(~is_short), leaf_chars),
            "text",
            encode,
            "ids",
            _TOKEN_IDS_TYPE,
        )
        .groupBy("doc_id", "digest", "count")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "ids")))["ids"].alias(
                "leaves"
            )
        )
    )
    long_docs = replace_column(
        chunks_by_doc, "leaves", merge_chunks, "token_ids", _TOKEN_IDS_TYPE
    )
    long_docs_with_duplicates = long_docs.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "count"))
    )
    return short_docs.unionByName(long_docs_with_duplicates.select(short_docs.columns))


def decode_tokens(
    rows: DataFrame,
    tokenizer_path: str,
    ids_col: str = "token_ids",
    text_col: str = "text",
) -> DataFrame:
    """Replace each row's token IDs with the decoded text, including special tokens.

    Invalid UTF-8 bytes become U+FFFD. Null and unknown IDs are skipped, and a null list decodes to
    an empty string. All rows and other columns are preserved, except that an existing `text_col` is replaced.
    """
    token_bytes = load_vocabulary(tokenizer_path).spellings

    def decode(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten()
        valid_ids = pc.if_else(
            pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(token_bytes))), ids, None
        )
        end_offsets = np.cumsum(id_lists.value_lengths().fill_null(0))
        tokens = pa.ListArray.from_arrays(
            np.r_[0, end_offsets], token_bytes.take(valid_ids).fill_null(b"")
        )
        return pa.array(
            [
                text.decode(errors="replace")
                for text in pc.binary_join(tokens, b"").to_pylist()
            ]
        )

    return replace_column(rows, ids_col, decode, text_col, StringType())


@dataclass(frozen=True)
class EncodingMerger:
    """Merges the encodings of adjacent chunks. A re-encoded window must match `margin` tokens at each end."""

    tokenizer: Broadcast
    spellings: pa.BinaryArray
    margin: int

    def concatenate(self, chunks: Sequence[np.ndarray]) -> np.ndarray:
        """Merge encoded chunks into the encoding of their concatenated text."""
        if len(chunks) == 1:
            return chunks[0]
        middle = len(chunks) // 2
        return self._join(
            self.concatenate(chunks[:middle]), self.concatenate(chunks[middle:])
        )

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ids = np.concatenate([left, right])
        window_radius = 2 * self.margin
        while True:
            start = max(len(left) - window_radius, 0)
            stop = min(len(left) + window_radius, len(ids))
            while self._starts_inside_a_character(ids[start]):
                start -= 1
            while stop < len(ids) and self._starts_inside_a_character(ids[stop]):
                stop += 1
            old_ids = ids[start:stop]
            text = b"".join(self.spellings.take(old_ids).to_pylist()).decode()
            new_ids = np.array(
                self.tokenizer.value.encode(text, add_special_tokens=False).ids,
                np.int32,
            )
            left_matches = start == 0 or np.array_equal(
                new_ids[: self.margin], old_ids[: self.margin]
            )
            right_matches = stop == len(ids) or np.array_equal(
                new_ids[-self.margin :], old_ids[-self.margin :]
            )
            if left_matches and right_matches:
                return np.concatenate([ids[:start], new_ids, ids[stop:]])
            window_radius *= 2

    def _starts_inside_a_character(self, token_id: int) -> bool:
        return self.spellings[token_id].as_py()[0] & 0xC0 == 0x80


def _split_into_chunks(texts: DataFrame, leaf_chars: int) -> DataFrame:
    """Split documents into chunks and shuffle them across tasks.

    Each row has the chunk's `text`, its index (`place`) and its document's number of occurrences (`count`).
    """

    @F.arrow_udf("array<string>")
    def split_texts(batch: pa.Array) -> pa.Array:
        return pa.array(
            (_bisect_text(text.as_py(), leaf_chars) for text in batch),
            pa.list_(pa.string()),
        )

    chunked_docs = texts.select(
        "doc_id",
        F.sha2("text", 256).alias("digest"),
        split_texts("text").alias("leaves"),
    )
    chunks = chunked_docs.select(
        "doc_id", "digest", F.posexplode_outer("leaves").alias("place", "text")
    )
    return chunks.groupBy(chunks.columns).count()


def _bisect_text(text: str, leaf_chars: int) -> list[str]:
    if len(text) <= leaf_chars:
        return [text]
    middle = len(text) // 2
    return _bisect_text(text[:middle], leaf_chars) + _bisect_text(
        text[middle:], leaf_chars
    )


def _to_arrow_lists(encodings: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, encodings)])
    return pa.ListArray.from_arrays(offsets, np.concatenate(encodings).view(np.int32))
