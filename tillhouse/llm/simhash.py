"""Near-duplicate detection using SimHash fingerprints and multi-index hashing.

Two fingerprints within Hamming distance `d` are within `d // m` in at least one of `m` segments
(Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing", 2012). Each
segment is indexed separately, every indexed value probes a small Hamming ball around itself, and
candidates are verified on all 64 bits. The search is exact.

Identical fingerprints share one index entry. Skewed buckets are split into pages that are compared
in separate tasks, and each comparison emits a spanning forest instead of all matching pairs.
"""

import re
from collections.abc import Iterator
from functools import partial
from itertools import chain, combinations, islice, repeat, tee

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.rows import (
    document_key,
    pack_rows,
    project,
    slice_batches,
    text_or_empty,
    unpack_rows,
    iter_utf8_bytes,
    with_sequence_ids,
)
from tillhouse.operators.graphs import connected_components
from tillhouse.operators.lookups import Lookup
from tillhouse.operators.ordering import first_per_key
from tillhouse.runtime.workspace import materialize

_SEED = 42
# Chunk size for both word splitting (in bytes) and hashing (in shingles).
_TEXT_CHUNK_BYTES = 1 << 16
_WHITESPACE_OR_END = re.compile(rb"\s|\Z")


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash fingerprint of non-null text as a signed 64-bit integer.

    ASCII letters are lowercased, and words are split on ASCII whitespace. A bit is 1 if it is set
    in the XXH64 of more than half the shingles, including duplicates. Text with fewer than
    `shingle_words` words forms a single shingle, and text with no words has fingerprint 0.
    """

    @F.arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(text, shingle_words) for text in iter_utf8_bytes(texts)],
            pa.int64(),
        )

    return compute_fingerprints(text)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Fingerprints are connected if they differ in at most `max_distance` bits. Text is never
    truncated, and null text is treated as empty. Duplicate rows are all returned. Ids are not used
    for matching, and `component_id` is null only if every id in the component is null. Empty input
    returns an empty result, and other columns are ignored.
    """
    clustered_df = _with_canonical_keys(
        docs, shingle_words, max_distance, id_col, text_col
    )
    return clustered_df.selectExpr(
        "key.id AS doc_id", "fingerprint", "keeper.id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one unchanged row per `find_near_duplicates` component: the row whose id is the `component_id`.

    If several rows share that id, ties are broken by content hash.
    """
    clustered_df = _with_canonical_keys(
        docs, shingle_words, max_distance, id_col, text_col
    )
    canonical_keys_df = clustered_df.filter("key = keeper").select("key")
    canonical_df = pack_rows(docs, key=document_key(id_col, text_col)).join(
        canonical_keys_df.hint("merge"), "key", "semi"
    )
    return unpack_rows(
        first_per_key(canonical_df, ["key"], [F.xxhash64(F.col("row").cast("string"))])
    )


def build_hamming_edges(
    fingerprints_df: DataFrame, max_distance: int, page_size: int = 512
) -> DataFrame:
    """Build edges from `node` to a smaller `root`, with the same connectivity as all pairs within `max_distance`.

    Splits `fingerprint` into the fewest segments that allow a probe radius of at most 1, which
    keeps segments long and buckets small.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    segments = np.array_split(np.arange(64), max_distance // 2 + 1)
    pages_df = materialize(
        _build_index_pages(
            fingerprints_df.select("fingerprint").distinct(), segments, page_size
        ),
        "pages",
    )
    page_pairs_df = (
        _find_candidate_page_pairs(pages_df, segments, max_distance)
        .repartition("tile")
        .drop("tile")
    )
    return page_pairs_df.mapInArrow(
        partial(_verify_candidates, max_distance=max_distance), "node long, root long"
    )


def _with_canonical_keys(
    docs: DataFrame, shingle_words: int, max_distance: int, id_col: str, text_col: str
) -> DataFrame:
    """Return each row's `key`, `fingerprint` and canonical key (`keeper`), the smallest in its component."""
    fingerprint = simhash(text_or_empty(text_col), shingle_words)
    fingerprints_df = materialize(
        project(docs, key=document_key(id_col, text_col), fingerprint=fingerprint),
        "fingerprints",
    )
    distinct_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min("key").alias("first"), F.count("*").alias("rows")
    )
    distinct_df = materialize(distinct_df, "distinct")
    roots_df = connected_components(
        build_hamming_edges(distinct_df, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    membership_df = distinct_df.join(roots_df, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    components_df = membership_df.groupBy("root").agg(
        F.min("first").alias("keeper"), F.sum("rows").alias("size")
    )
    duplicates_df = (
        Lookup.store(components_df.filter("size > 1"))
        .join(membership_df, "root")
        .select("fingerprint", "keeper")
    )
    return (
        Lookup.store(duplicates_df)
        .join(fingerprints_df, "fingerprint", "left")
        .withColumn("keeper", F.coalesce("keeper", "key"))
    )


def _build_index_pages(
    fingerprints_df: DataFrame, segments: list[np.ndarray], page_size: int
) -> DataFrame:
    """Split each (`segment`, `value`) bucket into pages of consecutive fingerprints, with their bitwise AND and OR."""
    segment_values = F.array(
        *(F.col("fingerprint").bitwiseAND(_bit_mask(bits)) for bits in segments)
    )
    entries_df = fingerprints_df.select(
        F.posexplode(segment_values).alias("segment", "value"), "fingerprint"
    )
    return (
        with_sequence_ids(entries_df, "segment", "value", "fingerprint")
        .groupBy("segment", "value", F.expr(f"ticket div {page_size}").alias("page"))
        .agg(
            F.collect_list("fingerprint").alias("members"),
            F.bit_and("fingerprint").alias("in_all"),
            F.bit_or("fingerprint").alias("in_any"),
        )
    )


def _find_candidate_page_pairs(
    pages_df: DataFrame, segments: list[np.ndarray], max_distance: int
) -> DataFrame:
    """Find page pairs whose segment values are within the probe radius. The larger value probes for the smaller."""
    radius = max_distance // len(segments)
    probe_masks = F.array(*(_hamming_ball_masks(bits, radius) for bits in segments))
    probes_df = (
        pages_df.withColumn("flip", F.explode(probe_masks[F.col("segment")]))
        .withColumn("sought", F.expr("value ^ flip"))
        .filter("sought <= value")
    )
    return (
        probes_df.alias("a")
        .join(
            pages_df.alias("b"), F.expr("a.segment = b.segment AND a.sought = b.value")
        )
        .filter(
            "a.value > b.value OR a.page > b.page OR a.page = b.page AND size(a.members) > 1"
        )
        # Prune on a Hamming distance lower bound: the bits that differ for every pair across the two pages.
        .filter(
            F.expr("bit_count((a.in_all & ~b.in_any) | (b.in_all & ~a.in_any))")
            <= max_distance
        )
        .selectExpr(
            "xxhash64(a.value, a.page, b.value, b.page) AS tile",
            "a.members AS ours",
            "b.members AS theirs",
        )
    )


def _hamming_ball_masks(bits: np.ndarray, radius: int) -> Column:
    return F.array(
        *(
            _bit_mask(flipped_bits)
            for distance in range(radius + 1)
            for flipped_bits in combinations(bits, distance)
        )
    )


def _bit_mask(bits) -> Column:
    return F.lit(np.uint64(sum(1 << int(bit) for bit in bits)).view(np.int64))


def _verify_candidates(
    tiles: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(tiles):
        pairs = (
            (left.values.to_numpy(), right.values.to_numpy())
            for left, right in zip(*batch.columns)
        )
        nodes, roots = np.hstack(
            [_spanning_forest(*pair, max_distance) for pair in pairs]
        )
        yield pa.record_batch({"node": nodes, "root": roots})


def _spanning_forest(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return a 2 x N array of edges from each non-root fingerprint to the smallest in its component."""
    is_match = np.bitwise_count((left[:, None] ^ right).view(np.uint64)) <= max_distance
    nodes = np.union1d(left, right)
    edges = np.stack(
        [
            nodes.searchsorted(page)[indices]
            for page, indices in zip((left, right), is_match.nonzero())
        ]
    )
    roots = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        edges = roots[edges]
    return np.stack([nodes, nodes[roots]])[:, nodes[roots] != nodes]


def _fingerprint(text: bytes, shingle_words: int) -> int:
    hashes = map(xxhash.xxh64_intdigest, _shingles(text, shingle_words), repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    shingle_count = 0
    while (chunk := np.fromiter(islice(hashes, _TEXT_CHUNK_BYTES), "<u8")).size:
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        shingle_count += chunk.size
    return int.from_bytes(
        np.packbits(2 * bit_counts > shingle_count).tobytes(), "little", signed=True
    )


def _shingles(text: bytes, shingle_words: int) -> Iterator[bytes]:
    words = chain.from_iterable(
        chunk.lower().split() for chunk in _iter_text_chunks(text)
    )
    first_words = list(islice(words, shingle_words))
    if 0 < len(first_words) < shingle_words:
        return iter([b" ".join(first_words)])
    iterators = tee(chain(first_words, words), shingle_words)
    return map(
        b" ".join,
        zip(
            *(
                islice(iterator, offset, None)
                for offset, iterator in enumerate(iterators)
            )
        ),
    )


def _iter_text_chunks(text: bytes) -> Iterator[bytes]:
    """Yield chunks that end on word boundaries, to avoid materializing every word of a long text at once."""
    start = 0
    while start < len(text):
        stop = _WHITESPACE_OR_END.search(text, start + _TEXT_CHUNK_BYTES).end()
        yield text[start:stop]
        start = stop
