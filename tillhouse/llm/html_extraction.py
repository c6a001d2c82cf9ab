"""Extract the main text of web pages by diffing each page against the one with the nearest URL.

Pages on the same host with similar paths share a template. Their text lines are aligned by longest
common subsequence, and the shared lines are removed.

Diffing misses boilerplate that varies between pages, such as adverts and comments, and would remove
a paragraph that two articles happen to share. Explicit markup therefore overrides the diff: text
marked as boilerplate or outside a marked article is dropped even if it is not shared, and the body
text of a marked article is kept even if it is.

When sorted by URL, the nearest path is always adjacent, so pages are shuffled once into balanced
range partitions and scanned with a sliding window of three. Consecutive duplicates count as one
page and are parsed once per range. A large host or run of duplicates spans many ranges, so the two
nearest distinct pages on either side are replicated into each range. This makes the result
independent of the partition boundaries.
"""

import math
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import cache, reduce
from itertools import batched, chain, groupby
from operator import itemgetter
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.alignment import shared_lines
from tillhouse.llm.html_lines import Line, parse_page_lines
from tillhouse.llm.rows import quoted_col, project, slice_batches, text_or_empty
from tillhouse.runtime.folders import write_parquet
from tillhouse.runtime.workspace import scratch_folder

_URL_PATTERN = r"(?s)^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)[^/?#]*([^#]*)"


class _DuplicatePages(NamedTuple):
    """Consecutive pages with identical HTML within one host and range."""

    rows: list[dict]
    lines: list[Line]


class _BoundaryPage(NamedTuple):
    """The sort key and digest of a page near a range boundary."""

    order: bytes
    digest: int


def extract_main_text(
    pages: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    range_rows: int = 100_000,
) -> DataFrame:
    """Return each row's `page_id`, `url`, main `text`, the `partner_url` it was diffed against and `shared_lines`.

    The text consists of all remaining blocks in page order, separated by blank lines. The partner
    is the previous or next page on the same host with different HTML, whichever shares the longer
    path and query prefix. Ties go to the previous page, and a partner that would leave no text is
    skipped. Pages with no host or partner are extracted using markup alone. Null and empty pages
    produce empty text. Ids may be null, and duplicate rows are preserved with identical results.
    Empty input produces empty output, and other columns are ignored.

    `range_rows` is the approximate maximum number of pages per task, which bounds the ids and URLs
    buffered for a run of duplicates. It does not affect the result.
    """
    if range_rows < 1:
        raise ValueError("range_rows must be positive")
    url = text_or_empty(url_col)
    host = F.lower(F.regexp_extract(url, _URL_PATTERN, 1))
    path = F.regexp_extract(url, _URL_PATTERN, 2)
    digest = F.xxhash64(host, text_or_empty(html_col))
    sort_key = F.concat_ws(
        "\0", host, path, quoted_col(id_col).cast("string"), F.hex(digest)
    ).cast("binary")
    keyed = project(
        pages,
        page_id=quoted_col(id_col),
        url=quoted_col(url_col),
        html=text_or_empty(html_col),
        host=host,
        path=path,
        order=sort_key,
    )
    ranges = _compute_balanced_ranges(
        project(pages, order=sort_key, digest=digest), range_rows
    )
    partitioned = keyed.select(
        "*", F.inline_outer(_range_assignments(ranges))
    ).repartitionById(max(len(ranges), 1), "range")
    schema = (
        StructType([keyed.schema["page_id"]]).add("url", "string").add("text", "string")
    )
    schema = schema.add("partner_url", "string").add("shared_lines", "integer")
    arrow_schema = to_arrow_schema(schema)

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            batch.to_pylist() for batch in slice_batches(batches)
        )
        sites = groupby(rows, itemgetter("range", "host"))
        for results in batched(
            chain.from_iterable(_extract_site(site) for _, site in sites), 128
        ):
            yield pa.RecordBatch.from_pylist(list(results), arrow_schema)

    return (
        partitioned.sortWithinPartitions("order", "url")
        .drop("order")
        .mapInArrow(extract_partition, schema)
    )


def _compute_balanced_ranges(
    keys: DataFrame, range_rows: int
) -> list[list[_BoundaryPage]]:
    """Range-partition the keys and return the first two and last two distinct pages of each range.

    Targets at least one range per shuffle partition.
    """
    shuffle_partitions = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    with scratch_folder(keys.sparkSession, "page_keys") as scratch_path:
        materialized_keys = write_parquet(keys, scratch_path)
        num_ranges = max(
            shuffle_partitions, math.ceil(materialized_keys.count() / range_rows)
        )
        sorted_keys = materialized_keys.repartitionByRange(
            num_ranges, "order"
        ).sortWithinPartitions("order")
        ranges = sorted_keys.mapInArrow(
            _find_boundary_pages, "orders array<binary>, digests array<long>"
        ).collect()
    return sorted(
        list(map(_BoundaryPage, map(bytes, boundary_keys), digests))
        for boundary_keys, digests in ranges
    )


def _find_boundary_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first_pages, last_pages = [], []
    for page in (
        _BoundaryPage(**key) for batch in batches for key in batch.to_pylist()
    ):
        if len(first_pages) < 2 and all(
            page.digest != other.digest for other in first_pages
        ):
            first_pages.append(page)
        last_pages = _last_two_distinct(last_pages, page)
    if first_pages:
        boundary_keys, digests = zip(*sorted({*first_pages, *last_pages}))
        yield pa.record_batch({"orders": [boundary_keys], "digests": [digests]})


def _last_two_distinct(
    passed: list[_BoundaryPage], page: _BoundaryPage
) -> list[_BoundaryPage]:
    return [other for other in passed if other.digest != page.digest][-1:] + [page]


def _assign_boundary_pages(
    ranges: Iterable[tuple[int, list[_BoundaryPage]]],
) -> Iterator[tuple[bytes, int]]:
    """Yield (sort key, range id) for the last two distinct pages before each range in iteration order."""
    previous_pages: list[_BoundaryPage] = []
    for range_id, boundary_pages in ranges:
        yield from ((page.order, range_id) for page in previous_pages)
        previous_pages = reduce(_last_two_distinct, boundary_pages, previous_pages)


def _range_assignments(ranges: list[list[_BoundaryPage]]) -> Column:
    """Return an array column of each page's own `range` and any it is replicated to, which are flagged `lent`."""
    range_starts = [boundary_pages[0].order for boundary_pages in ranges[1:]]
    replicas = defaultdict(list)
    reversed_ranges = reversed(
        [
            (range_id, boundary_pages[::-1])
            for range_id, boundary_pages in enumerate(ranges)
        ]
    )
    for sort_key, range_id in chain(
        _assign_boundary_pages(enumerate(ranges)),
        _assign_boundary_pages(reversed_ranges),
    ):
        replicas[sort_key].append((range_id, True))

    @F.arrow_udf("array<struct<range: int, lent: boolean>>")
    def assign_ranges(keys: pa.Array) -> pa.Array:
        assignments = (
            [(bisect_right(range_starts, key), False), *replicas.get(key, ())]
            for key in keys.to_pylist()
        )
        return pa.array(
            assignments, pa.list_(pa.struct({"range": pa.int32(), "lent": pa.bool_()}))
        )

    return assign_ranges("order")


def _extract_site(rows: Iterator[dict]) -> Iterator[dict]:
    runs = (
        _DuplicatePages(list(run), parse_page_lines(html))
        for html, run in groupby(rows, lambda row: row.pop("html"))
    )
    previous_run, current_run = None, next(runs)
    for next_run in chain(runs, [None]):
        neighbours = [
            (other.rows[index], other.lines)
            for other, index in ((previous_run, -1), (next_run, 0))
            if other
        ]
        yield from _extract_duplicate_pages(
            current_run, neighbours if current_run.rows[0]["host"] else []
        )
        previous_run, current_run = current_run, next_run


def _extract_duplicate_pages(
    duplicates: _DuplicatePages, neighbours: list[tuple[dict, list[Line]]]
) -> Iterator[dict]:
    """Extract each duplicate's text, trying the closest path first. Results are cached per neighbour order."""

    @cache
    def diff_against(*neighbour_indices: int) -> dict:
        for partner, lines in (neighbours[index] for index in neighbour_indices):
            shared_indices = shared_lines(
                [line.text for line in duplicates.lines], [line.text for line in lines]
            )
            if text := _select_main_text(duplicates.lines, shared_indices):
                return {
                    "text": text,
                    "partner_url": partner["url"],
                    "shared_lines": len(shared_indices),
                }
        return {"text": _select_main_text(duplicates.lines, set()), "shared_lines": 0}

    for row in duplicates.rows:
        if not row["lent"]:
            prefix_lengths = [
                len(commonprefix([row["path"], partner["path"]]))
                for partner, _ in neighbours
            ]
            yield row | diff_against(
                *sorted(
                    range(len(neighbours)), key=lambda index: -prefix_lengths[index]
                )
            )


def _select_main_text(lines: list[Line], shared_indices: set[int]) -> str:
    """Join the lines that are not shared, letting explicit markup override the diff.

    The article body is its largest container plus any other with at least one unshared line. Other
    containers that are fully shared, such as a donation box, are treated as template.
    """
    content = {i: line for i, line in enumerate(lines) if not line.is_furniture}
    article = {i: line for i, line in content.items() if line.in_article}
    container_sizes: Counter[int] = Counter()
    for line in article.values():
        container_sizes[line.container] += len(line.text)
    body_containers = {
        line.container for i, line in article.items() if i not in shared_indices
    } | dict(container_sizes.most_common(1)).keys()
    main_lines = (
        line
        for i, line in (article or content).items()
        if i not in shared_indices or line.container in body_containers
    )
    return "\n\n".join(line.text for line in main_lines)
