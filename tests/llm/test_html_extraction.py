"""Test diff-based boilerplate removal, line alignment and HTML parsing. The pages are synthetic."""

import html
import re
from functools import cache

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparison import rows_of, sorted_column_values
from tests.llm.corpus import LONG_TEXT, read_sample_table, with_conflicting_columns
from tillhouse.llm.alignment import shared_lines
from tillhouse.llm.html_extraction import extract_main_text
from tillhouse.llm.html_lines import parse_page_lines
from tillhouse.llm.queries import page_texts

SCHEMA = "page_id long, url string, html string"


def make_plain_page(*blocks: str) -> str:
    """Build a page of plain divs, with no semantic markup."""
    return "".join(f"<div>{block}</div>" for block in blocks)


def extract_column_values(spark, pages: dict[str, str], column: str = "text") -> list:
    pages_df = spark.createDataFrame(
        [(page_id, *page) for page_id, page in enumerate(pages.items())], SCHEMA
    )
    return [
        value
        for _, value in rows_of(extract_main_text(pages_df).select("page_id", column))
    ]


@given(st.text("abcd", max_size=14), st.text("abce", max_size=14))
def test_shared_lines_are_a_longest_common_subsequence(page_lines, partner_lines):
    @cache
    def lcs_length(left: str, right: str) -> int:
        if not left or not right:
            return 0
        if left[0] == right[0]:
            return 1 + lcs_length(left[1:], right[1:])
        return max(lcs_length(left[1:], right), lcs_length(left, right[1:]))

    shared = "".join(
        page_lines[i] for i in sorted(shared_lines(page_lines, partner_lines))
    )
    assert (
        len(shared)
        == lcs_length(shared, partner_lines)
        == lcs_length(page_lines, partner_lines)
    )


@pytest.mark.parametrize(
    ("markup", "lines"),
    [
        (
            "<p>a\n <b>b</b>c<br>d&nbsp;&amp;lt; &#233;&#x1F600;<p>e &copy",
            ["a bc d &lt; é\U0001f600", "e ©"],
        ),
        (
            '<head><title>t</title><style>p{}</style><script>s="</p><p>x"</script><body>a<!-- <p>b -->c',
            ["ac"],
        ),
        (
            "<ul><li class=ad>x<li>a<ul><li>b</ul></ul><p class='cookie-notice'><b>y<p>c",
            ["a", "b", "c"],
        ),
        (
            "<header>x</header><nav>x</nav><aside>x</aside><form>x<input></form><footer>x</footer>a",
            ["a"],
        ),
        (
            "<div id=readerComments><article>x</article></div><div class='has-sidebar shadow'>a</div>",
            ["a"],
        ),
        (
            "<form><main><header><h1>a</h1></header><p hidden>x<p>b<button>x</button></main></form>",
            ["a", "b"],
        ),
        (
            "<div><a href=/>x</a> | <a href='>'>y</a></div><div>see <a href=/>a</a></div>",
            ["see a"],
        ),
        (
            "<table><tr><td>a<td>b<tr><td>c</table></div></p>1 < 2<![odd]><a href='cut",
            ["a", "b", "c", "1 < 2"],
        ),
    ],
)
def test_parses_markup_into_visible_text_lines(markup, lines):
    assert [
        line.text for line in parse_page_lines(markup) if not line.is_furniture
    ] == lines


def test_removes_lines_shared_with_nearest_page_on_same_host(spark):
    pages = {
        "http://a.test/news/1": make_plain_page("News menu", "One", "Imprint"),
        "https://user@A.test:8080/news/2#top": make_plain_page(
            "News menu", "Two", "Basket", "Imprint", "News menu"
        ),
        "http://a.test/shop/1": make_plain_page("Basket", "Three", "Imprint"),
        "http://a.test/shop/2?page=2": make_plain_page("Basket", "Four", "Imprint"),
        "http://b.test/shop/2": make_plain_page("Basket", "Five"),
    }
    assert extract_column_values(spark, pages) == [
        "One",
        "Two\n\nBasket\n\nNews menu",
        "Three",
        "Four",
        "Basket\n\nFive",
    ]
    first, second, third, fourth, _ = pages
    assert extract_column_values(spark, pages, "partner_url") == [
        second,
        first,
        fourth,
        third,
        None,
    ]


def test_partner_selection_skips_duplicate_pages(spark):
    articles = {"a": "First", "story": "Same", "story?from=feed": "Same", "z": "Last"}
    pages = {
        f"http://a.test/{path}": make_plain_page("Menu", text)
        for path, text in articles.items()
    }
    assert extract_column_values(spark, pages) == list(articles.values())


@pytest.mark.parametrize("ranges", [1, 8, 40])
def test_removes_boilerplate_from_consecutive_duplicates_across_partition_boundaries(
    spark, configure, ranges
):
    configure({"spark.sql.shuffle.partitions": str(ranges)})
    articles = (
        ["Opening"] * 20
        + ["Single"]
        + ["Middle"] * 25
        + ["Opening", "Middle"]
        + ["Closing"] * 16
    )
    rows = [
        (n, f"http://hot.test/{n:02d}", make_plain_page("Menu", text, "Imprint"))
        for n, text in enumerate(articles)
    ]
    result = extract_main_text(spark.createDataFrame(rows + rows[30:31] * 2, SCHEMA))
    partner_ids = [20] * 20 + [21] + [20] * 19 + [46] * 6 + [45, 46] + [47] * 16
    expected = [
        (n, articles[n], f"http://hot.test/{partner_ids[n]}")
        for n in sorted([*range(64), 30, 30])
    ]
    assert rows_of(result.select("page_id", "text", "partner_url")) == expected
    assert (
        max(
            sorted_column_values(
                result.groupBy(F.spark_partition_id()).count(), "count"
            )
        )
        <= 66 / ranges + 3
    )


def test_removes_shared_div_but_keeps_shared_paragraph_inside_article(spark):
    template = "<div>Offer {0}</div><article><h1>Title {0}</h1><p>Quoted</p><div class=box><p>Donate</p></div></article>"
    pages = {f"http://a.test/{n}": template.format(n // 2) for n in range(3)}
    assert extract_column_values(spark, pages) == [
        "Title 0\n\nQuoted",
        "Title 0\n\nQuoted",
        "Title 1\n\nQuoted",
    ]


@pytest.mark.parametrize("ranges", [8, 40])
def test_splits_skewed_host_across_partitions_and_preserves_partners(
    spark, configure, ranges
):
    configure({"spark.sql.shuffle.partitions": str(ranges)})
    urls = [f"http://hot.test/{n // 2:02d}/{n % 2}" for n in range(54)]
    rows = [
        (n, url, make_plain_page(f"Section {n // 2}", f"Text {n}"))
        for n, url in enumerate(urls)
    ]
    result = extract_main_text(spark.createDataFrame(rows, SCHEMA))
    assert rows_of(result) == [
        (n, url, f"Text {n}", urls[n ^ 1], 1) for n, url in enumerate(urls)
    ]
    assert (
        max(
            sorted_column_values(
                result.groupBy(F.spark_partition_id()).count(), "count"
            )
        )
        <= 8
    )


def test_splits_duplicates_into_bounded_ranges_with_one_shuffle_partition(
    spark, configure
):
    configure({"spark.sql.shuffle.partitions": "1"})
    articles = ["Copied"] * 59 + ["Other"]
    rows = [
        (n, f"http://hot.test/{n:02d}", make_plain_page("Menu", text))
        for n, text in enumerate(articles)
    ]
    result = extract_main_text(spark.createDataFrame(rows, SCHEMA), range_rows=10)
    assert rows_of(result.select("page_id", "text")) == list(enumerate(articles))
    assert (
        max(
            sorted_column_values(
                result.groupBy(F.spark_partition_id()).count(), "count"
            )
        )
        <= 12
    )


def test_returns_one_row_per_edge_case_page(spark):
    long_lines = [line.strip() for line in LONG_TEXT.split("\n")]
    duplicate_row = (4, "http://a.test/same", make_plain_page("Same"))
    rows = [
        (1, None, "a"),
        (1, None, "a<p>b"),
        (2, "", None),
        (3, "::", ""),
        duplicate_row,
        duplicate_row,
    ]
    rows += [
        (
            5,
            "http://b.test/long",
            "<div>" * 5000 + make_plain_page("Menu", *long_lines),
        ),
        (None, "//b.test", "Menu<p>c"),
    ]
    result = extract_main_text(
        with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    ).select("page_id", "text")
    expected_short_rows = [
        (1, "a"),
        (1, "a\n\nb"),
        (2, ""),
        (3, ""),
        (4, "Same"),
        (4, "Same"),
    ]
    assert rows_of(result) == [
        *expected_short_rows,
        (5, "\n\n".join(long_lines)),
        (None, "c"),
    ]
    assert extract_column_values(spark, {}) == []


def test_page_texts_query_matches_article_blocks(spark, sample):
    expected = []
    for page in read_sample_table(sample, "pages").to_pylist():
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        text = "\n\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert rows_of(
        page_texts(spark, sample).select("page_id", "url", "text", "n_chars")
    ) == sorted(expected)
