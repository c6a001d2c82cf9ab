"""Test that sketch estimates match exact results within their stated error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from tests.comparison import rows_of, run_sql
from tillhouse.analytics import queries


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, data_root, awkward_data) -> str:
    """Return the path of the edge-case dataset or the largest sample, since sketches are exact on small inputs."""
    return awkward_data if request.param == "awkward" else str(data_root / "sf0.1")


def assert_estimates_last_column(estimated, exact):
    expected = [
        (*row[:-1], pytest.approx(row[-1], rel=0.05, abs=2 if row[-1] else 0))
        for row in rows_of(exact)
    ]
    assert rows_of(estimated) == expected


def test_approx_unique_customers(spark, data_dir):
    exact_sql = """
        SELECT region, level, CASE level WHEN 'month' THEN date_trunc('month', order_date)
                                         WHEN 'year' THEN date_trunc('year', order_date) END::DATE,
               count(*), count(DISTINCT customer_id)
        FROM (SELECT *, unnest(['month', 'year', 'all']) AS level FROM sales_fact) GROUP BY ALL
    """
    assert_estimates_last_column(
        queries.approx_unique_customers(spark, data_dir), run_sql(exact_sql, data_dir)
    )


def test_approx_column_profile(spark, data_dir):
    exact_sql = """
        SELECT string_split(source_file, '/')[3], name, count(*), count(*) - count(text), max(length(text)),
               count(DISTINCT text)
        FROM raw_sales UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS(* EXCLUDE (source_file)))) GROUP BY ALL
    """
    assert_estimates_last_column(
        queries.approx_column_profile(spark, data_dir), run_sql(exact_sql, data_dir)
    )


def test_approx_order_value_quantiles(spark, data_dir):
    exact_sql = """
        SELECT year(order_date), category, list(sales_amount ORDER BY sales_amount)
        FROM sales_fact WHERE sales_amount IS NOT NULL GROUP BY ALL
    """
    groups = {
        (year, category): amounts
        for year, category, amounts in rows_of(run_sql(exact_sql, data_dir))
    }
    quantiles = rows_of(queries.approx_order_value_quantiles(spark, data_dir))
    assert [row[:3] for row in quantiles] == [
        (*group, percentile) for group in groups for percentile in (25, 50, 75, 90, 99)
    ]
    for year, category, percentile, count, value in quantiles:
        amounts, rank_tolerance = groups[year, category], 0.001 * count + 1
        min_rank = bisect_left(amounts, value) + 1
        max_rank = bisect_right(amounts, value)
        assert count == len(amounts)
        assert min_rank <= max_rank
        assert (
            min_rank - rank_tolerance
            <= count * percentile / 100
            <= max_rank + rank_tolerance
        )


def test_approx_frequent_keys(spark, data_dir):
    exact_sql = """
        SELECT name, text, count(*)
        FROM raw_sales UNPIVOT (text FOR name IN (customer_id, product_id, source_file)) GROUP BY ALL
    """
    exact_counts = {
        (column, value): count
        for column, value, count in rows_of(run_sql(exact_sql, data_dir))
    }
    row_count = sum(
        count for (column, _), count in exact_counts.items() if column == "source_file"
    )
    estimates = {
        row[:2]: row[2:]
        for row in rows_of(queries.approx_frequent_keys(spark, data_dir))
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.01 * row_count
    } <= set(estimates)
    for key, (estimate, total_rows) in estimates.items():
        assert exact_counts[key] >= 0.008 * row_count
        assert (estimate, total_rows) == (
            pytest.approx(exact_counts[key], abs=0.002 * row_count),
            row_count,
        )
