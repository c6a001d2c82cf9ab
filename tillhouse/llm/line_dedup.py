"""Deduplicate passages across a corpus using sliding windows of consecutive lines.

Uses only built-in expressions. Duplicate detection shuffles only hashes and line numbers, and each
text is shuffled once, for the join with its duplicate spans.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.rows import (
    document_key,
    pack_rows,
    project,
    text_or_empty,
    unpack_rows,
)
from tillhouse.operators.lookups import Lookup
from tillhouse.runtime.folders import write_parquet
from tillhouse.runtime.workspace import materialize, scratch_folder

_WHITESPACE = " \t\r\f\v"


def remove_repeated_lines(
    docs: DataFrame, window: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove the lines covered by every occurrence of a window after its first.

    Lines are split on line feeds and trimmed for comparison. Blank lines are excluded from windows
    and removed only when they fall inside a removed window. The first occurrence is chosen by
    smallest id (nulls last), then earliest line. Its lines are removed only where a later
    occurrence overlaps them.

    Returns every row with its deduplicated text, `n_lines` (the original count), `removed_lines`
    and `removed_spans` (merged, zero-based `[start, stop)` line ranges). These overwrite input
    columns of the same name. Null text becomes empty, and long texts are searched in full. Rows
    with the same id and text are treated as one document and get the same result; other rows that
    share an id are ordered by text hash. Empty input gives empty output.
    """
    if window < 1:
        raise ValueError("window must be positive")
    key = document_key(id_col, text_col)
    with scratch_folder(docs.sparkSession, "windows") as scratch_dir:
        windows = write_parquet(
            _hash_line_windows(
                project(docs, key=key, text=text_or_empty(text_col)), window
            ),
            f"{scratch_dir}/all",
        )
        spans = materialize(
            _merge_spans(_find_duplicate_windows(windows, f"{scratch_dir}/repeated")),
            "spans",
        )
    # Force a sort-merge join: spans grow with the corpus, so never broadcast them, however well their files compress.
    docs_with_spans = (
        pack_rows(docs, key=key)
        .join(spans.hint("merge"), "key", "left")
        .select(
            "row",
            F.split(F.coalesce(F.col("row")[text_col], F.lit("")), "\n").alias("lines"),
            F.coalesce("spans", F.array()).alias("spans"),
        )
    )
    removed_count = F.aggregate(
        "spans", F.lit(0), lambda total, span: total + span["stop"] - span["start"]
    )
    outputs = {
        "n_lines": F.size("lines"),
        "removed_lines": removed_count,
        "removed_spans": F.col("spans"),
    }
    return unpack_rows(docs_with_spans, {text_col: _text_between_spans()} | outputs)


def _hash_line_windows(texts: DataFrame, window: int) -> DataFrame:
    """Return each window's 128-bit hash and its location (`place`): the document key and line range."""
    numbered_lines = F.transform(
        F.split("text", "\n"),
        lambda line, i: F.struct(
            i.alias("at"), F.btrim(line, F.lit(_WHITESPACE)).alias("text")
        ),
    )
    lines = texts.select(
        "key", F.filter(numbered_lines, lambda line: line["text"] != "").alias("lines")
    )
    window_starts = F.when(
        F.size("lines") >= window, F.sequence(F.lit(1), F.size("lines") - window + 1)
    )
    windows = lines.select(
        "key", "lines", F.explode(window_starts).alias("first")
    ).select("key", F.slice("lines", "first", window).alias("lines"))
    first_line = F.col("lines")[0]["at"]
    last_line = F.col("lines")[window - 1]["at"]
    return windows.select(
        F.xxhash64("lines.text").alias("hash_high"),
        F.xxhash64(F.lit(1), "lines.text").alias("hash_low"),
        F.struct("key", first_line.alias("start"), (last_line + 1).alias("stop")).alias(
            "place"
        ),
    )


def _find_duplicate_windows(windows: DataFrame, scratch_dir: str) -> DataFrame:
    """Locate each window's occurrences after the first. Partial aggregation limits a hot key to one row per task."""
    hash_cols = ["hash_high", "hash_low"]
    occurrences = windows.groupBy(*hash_cols).agg(
        F.min("place").alias("first"), F.count("*").alias("times")
    )
    first_occurrences = Lookup.store(
        occurrences.filter("times > 1").drop("times"), scratch_dir
    )
    return (
        first_occurrences.join(windows, hash_cols)
        .filter("place != first")
        .select("place.*")
    )


def _merge_spans(line_ranges: DataFrame) -> DataFrame:
    """Sort each document's line ranges and merge those that overlap or are adjacent."""
    covered = F.col("covered")

    def is_span_end(i: Column) -> Column:
        return F.coalesce(
            F.get(covered, i)["stop"] < F.get(covered, i + 1)["start"], F.lit(True)
        )

    spans = F.zip_with(
        F.filter(covered, lambda _, i: is_span_end(i - 1)),
        F.filter(covered, lambda _, i: is_span_end(i)),
        lambda first, last: F.struct(
            first["start"].alias("start"), last["stop"].alias("stop")
        ),
    )
    sorted_ranges = line_ranges.groupBy("key").agg(
        F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("covered")
    )
    return sorted_ranges.select("key", spans.alias("spans"))


def _text_between_spans() -> Column:
    starts = F.concat(F.array(F.lit(0)), "spans.stop")
    stops = F.concat("spans.start", F.array(F.size("lines")))
    retained_segments = F.zip_with(
        starts, stops, lambda start, stop: F.slice("lines", start + 1, stop - start)
    )
    return F.array_join(F.flatten(retained_segments), "\n")
