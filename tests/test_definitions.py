"""Check every query against its reference SQL definition, or a result derived from those definitions."""

import pytest
from pyspark.sql import functions as F
from tests.comparison import assert_tables_equal, rows_of, run_sql
from tests.uploads import (
    decode_uploads,
    get_read_status,
    run_sql_on_uploads,
    read_uploads,
)
from tillhouse.datasets.catalogue import all_queries
from tillhouse.datasets.definitions import load_definition, has_definition

QUERIES = all_queries()
ORDERED_QUERIES = {
    "top_products",
    "monthly_revenue_trend",
    "customer_rfm",
    "regional_performance",
    "recent_job_runs",
}


@pytest.fixture(autouse=True)
def awkward_data_is_planned_as_at_scale(request):
    """Use large-scale query plans for the edge-case dataset, to test each query with broadcast and shuffle joins."""
    if "awkward" in request.node.name:
        request.getfixturevalue("as_at_scale")


@pytest.mark.parametrize("name", [name for name in QUERIES if has_definition(name)])
def test_query_matches_sql_definition(spark, data_dir, name):
    assert_tables_equal(
        QUERIES[name](spark, data_dir),
        run_sql(load_definition(name), data_dir),
        ordered=name in ORDERED_QUERIES,
    )


@pytest.mark.parametrize(
    ("name", "known"),
    [
        (
            "customer_clusters",
            "customer_id, recency_days, frequency, monetary_value FROM ${rfm_quintile_scores}",
        ),
        ("repeat_purchase_model", "* FROM ${repeat_purchase_outcomes}"),
        ("customer_value_forecast", "* FROM ${customer_value_outcomes}"),
        ("daily_revenue_forecast", "* FROM ${daily_revenue_outcomes}"),
        ("category_imputation", "* FROM ${product_label_counts}"),
    ],
    ids=lambda text: text.split()[0],
)
def test_model_appends_non_null_prediction_to_reference_columns(
    spark, data_dir, name, known
):
    result = QUERIES[name](spark, data_dir).toArrow()
    assert result.columns[-1].null_count == 0
    assert_tables_equal(
        result.select(result.column_names[:-1]), run_sql(f"SELECT {known}", data_dir)
    )


def test_scans_match_reference_decoder(spark, data_dir):
    assert_tables_equal(
        QUERIES["csv_scan"](spark, data_dir),
        decode_uploads(read_uploads(data_dir, (".csv",))),
    )
    decoded = decode_uploads(read_uploads(data_dir))
    expected = run_sql(
        "SELECT *, split_part(source_file, '.', -1) AS format FROM decoded",
        decoded=decoded,
    )
    assert_tables_equal(QUERIES["multi_format_scan"](spark, data_dir), expected)


def test_landing_validation_validates_readable_files_and_marks_others_as_errors(
    spark, data_dir
):
    result_df = QUERIES["landing_validation"](spark, data_dir)
    read_statuses = sorted(
        (key, *get_read_status(key, content))
        for key, content in read_uploads(data_dir).items()
    )
    assert (
        rows_of(result_df.select("source_file", "read_status", "skipped_lines"))
        == read_statuses
    )
    columns = [
        "validation_status",
        "total_rows",
        "duplicate_orders",
        "invalid_amounts",
        "issues",
    ]
    reports = run_sql_on_uploads(
        f"SELECT file_name, {', '.join(columns)} FROM ${{file_validation}}", data_dir
    )
    results_by_file = {row[0]: row[1:] for row in rows_of(reports)}
    results_by_file |= {
        key: ("ERROR", *[None] * 4)
        for key, status, _ in read_statuses
        if status not in ("ok", "partial")
    }
    expected = [
        (key, *results_by_file.get(key, ("PASSED", 0, 0, 0, "")))
        for key, *_ in read_statuses
    ]
    assert rows_of(result_df.select("source_file", *columns)) == expected


def test_compaction_preserves_rows_in_order_month_partitions(spark, data_dir):
    partitions_df = QUERIES["snapshot_compaction"](spark, data_dir)
    assert_tables_equal(
        partitions_df.drop("file_count"),
        run_sql(load_definition("order_month_totals"), data_dir),
    )
    assert partitions_df.select(F.min("file_count")).first()[0] >= 1
