"""Test cleaning, fact table constraints, profiling and routing on synthetic dirty data."""

import json
from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.builders import NOON_UTC, make_fact_df, make_df, order, make_raw_df, sale
from tests.comparison import rows_of, sorted_column_values
from tillhouse.functions.parsing import parse_double
from tillhouse.operators import (
    cleaning,
    constraints,
    lookups,
    primary_key,
    profiling,
    routing,
    tracking,
)


def test_invalid_rows_are_dropped_before_deduplication(spark):
    bad_rows = [sale("B", sales_amount=amount) for amount in ("0", "-1", None, "abc")]
    raw_df = make_raw_df(
        spark,
        sale(None),
        sale("NA"),
        sale("A", sales_amount="-1"),
        sale("A", sales_amount="5"),
        *bad_rows,
    )
    assert rows_of(cleaning.sales_etl(raw_df).select("order_id", "sales_amount")) == [
        ("A", 5.0),
        ("NA", 12.0),
    ]
    assert rows_of(cleaning.stage_counts(raw_df).drop("stage")) == [
        (1, 8, 0),
        (2, 7, 1),
        (3, 2, 5),
        (4, 2, 0),
    ]


@pytest.mark.parametrize("partitions", [1, 5])
def test_deduplication_keeps_first_row_by_source_file_and_raw_values(spark, partitions):
    rows = [
        sale("A", "raw/b.csv", region="A"),
        *(sale("A", region=region) for region in (None, "b", "Z")),
    ]
    assert sorted_column_values(
        cleaning.sales_etl(make_raw_df(spark, *rows).repartition(partitions)), "region"
    ) == ["Z"]


def test_unparseable_dates_and_quantities_become_null_without_dropping_rows(spark):
    rows = [
        sale("A", order_date="2024-02-30", quantity="x"),
        sale("B", order_date="2024-04-01", quantity="2.5"),
    ]
    cleaned_df = cleaning.sales_etl(make_raw_df(spark, *rows), NOON_UTC)
    assert rows_of(
        cleaned_df.select(
            "order_id", "order_date", "quarter", "revenue", "processed_timestamp"
        )
    ) == [
        ("A", None, None, None, NOON_UTC),
        ("B", date(2024, 4, 1), 2, 24.0, NOON_UTC),
    ]


def test_revenue_uses_sales_amount_unless_price_column_is_given(spark):
    typed_df = cleaning.cast_measures(make_raw_df(spark, sale("A"))).withColumn(
        "price", parse_double("unit_price")
    )
    assert sorted_column_values(cleaning.derive_revenue(typed_df), "revenue") == [36.0]
    assert sorted_column_values(
        cleaning.derive_revenue(typed_df, "price"), "revenue"
    ) == [12.0]


def test_every_constraint_violation_is_reported_with_its_raw_value(spark):
    raw_df = make_raw_df(
        spark,
        sale(
            "sound",
            customer_id="\U0001f600" * 50,
            unit_price=None,
            region=None,
            sales_amount="0.005",
        ),
        sale("long", customer_id="c" * 51),
        sale("nan", sales_amount="NaN"),
        sale("tiny", sales_amount="0.004", quantity="0"),
        sale("unread", order_date="2024-1-5", unit_price="free"),
    )
    assert sorted_column_values(constraints.loadable_orders(raw_df), "order_id") == [
        "sound"
    ]
    assert rows_of(constraints.constraint_rejects(raw_df).drop("source_file")) == [
        ("long", "customer_id", "too_long", "c" * 51),
        ("nan", "revenue", "bad_number", None),
        ("nan", "sales_amount", "bad_number", "NaN"),
        ("tiny", "quantity", "positive", "0"),
        ("tiny", "sales_amount", "positive", "0.004"),
        ("unread", "order_date", "not_null", "2024-1-5"),
        ("unread", "unit_price", "bad_number", "free"),
    ]


def test_split_by_constraints_accepts_custom_rules(spark):
    processed_df = cleaning.sales_etl(
        make_raw_df(spark, sale("A"), sale("B", region="Moon"), sale("C", region=None))
    )
    valid_df, rejected_df = constraints.split_by_constraints(
        processed_df, [constraints.Rule("region", "unknown", "region != 'North'")]
    )
    assert sorted_column_values(valid_df, "order_id") == ["A", "C"]
    assert sorted_column_values(rejected_df, "violations") == [
        [{"column_name": "region", "rule": "unknown"}]
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20], ids=["shuffled", "broadcast"])
def test_new_order_deduplication_keeps_first_source_file(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", broadcast_bytes)
    incoming_df = make_raw_df(
        spark, sale("old"), sale("new", "raw/c.csv"), sale("new", "raw/b.csv")
    )
    fact_df = make_fact_df(spark, order("old"), order("old"), order("other")).select(
        "order_id"
    )
    existing_df = primary_key.find_existing_rows(fact_df, incoming_df)
    assert rows_of(existing_df) == [("old",)]
    assert sorted_column_values(
        primary_key.first_per_new_order(incoming_df, existing_df), "source_file"
    ) == ["raw/b.csv"]


def test_key_repair_keeps_earliest_load_and_rerun_removes_no_rows(spark):
    later_row = order("A", revenue=5, processed_timestamp=NOON_UTC + timedelta(1))
    fact_df = make_fact_df(
        spark,
        later_row,
        later_row,
        order("A", revenue=7),
        order("A", revenue=None, processed_timestamp=None),
    )
    repaired_df = primary_key.repair_keys(fact_df)
    assert rows_of(
        repaired_df.select("revenue", "removed_rows", "removed_revenue")
    ) == [(Decimal(7), 3, Decimal(10))]
    assert sorted_column_values(
        primary_key.repair_keys(repaired_df), "removed_rows"
    ) == [0]


def test_quality_report_counts_null_ids_as_duplicates_and_only_numeric_amounts_as_invalid(
    spark,
):
    bad_rows = [
        sale(None, sales_amount=amount) for amount in ("0", "-1", None, "abc", "NaN")
    ]
    report = profiling.quality_report(
        make_raw_df(spark, *bad_rows, sale("A", order_date="soon")), NOON_UTC
    ).first()
    assert report.validation_status == "WARNING"
    assert report.issues == ["Found 4 duplicate orders", "Found 2 invalid amounts"]
    assert (
        report.stats.null_values["order_id"],
        report.stats.null_values["sales_amount"],
    ) == (5, 1)
    assert tuple(report.stats.date_range) == ("2024-03-15", "soon")


def test_nulls_and_cross_file_duplicates_pass_validation(spark):
    raw_df = make_raw_df(spark, sale("A", customer_id=None), sale("A", "raw/b.csv"))
    results = profiling.quality_verdict(profiling.profile_files(raw_df)).toArrow()
    assert results["validation_status"].to_pylist() == ["PASSED", "PASSED"]


def test_quality_gate_uses_latest_report_and_fails_open(spark):
    def make_report(version_id, name, status, truncate_at=None):
        body = json.dumps({"validation_status": status, "stats": {"total_rows": 9}})[
            :truncate_at
        ]
        return {
            "version_id": version_id,
            "report_key": f"metadata/{name}_metadata.json",
            "written_at": NOON_UTC,
            "body": body,
        }

    reports = [
        make_report(1, "a", "PASSED"),
        make_report(2, "a", "WARNING"),
        make_report(3, "b", "WARNING"),
    ]
    reports += [
        make_report(4, "b", "WARNING", truncate_at=-1),
        make_report(5, "c", "passed"),
    ]
    files_df = make_raw_df(
        spark, *(sale("A", f"raw/{name}.csv") for name in "abcd")
    ).select("source_file")
    status_df = routing.attach_quality_status(
        files_df, make_df(spark, "report_docs", reports)
    )
    assert rows_of(routing.route_by_quality(status_df)) == [
        ("raw/a.csv", "WARNING", 9, "quarantine"),
        ("raw/b.csv", "UNKNOWN", 0, "etl"),
        ("raw/c.csv", "passed", 9, "quarantine"),
        ("raw/d.csv", "UNKNOWN", 0, "etl"),
    ]
    assert set(
        sorted_column_values(
            routing.route_by_quality(status_df, accept=["PASSED"]), "route"
        )
    ) == {"quarantine"}


def test_capacity_tier_requires_both_file_size_and_row_count_thresholds(spark):
    file_stats = [
        (9.99, 10**7),
        (10.0, 10_000),
        (600.0, 999_999),
        (500.0, 10**6),
        (600.0, None),
    ]
    audit = [
        {
            "job_name": "j",
            "triggered_at": NOON_UTC,
            "file_size_mb": size,
            "total_rows": rows,
        }
        for size, rows in file_stats
    ]
    tiers_df = tracking.load_capacity_tiers(make_df(spark, "load_audit", audit))
    expected = [(2, 2, 1), (5, 1, 0), (10, 1, 0), (20, 1, 0)]
    assert (
        rows_of(tiers_df.select("capacity_units", "dispatches", "undersized"))
        == expected
    )


def test_missing_column_is_profiled_as_null(spark):
    raw_df = make_raw_df(spark, sale("A")).drop("sales_amount", "order_date")
    assert rows_of(profiling.profile_invalid_amounts(raw_df)) == [("raw/a.csv", 0)]
    assert rows_of(profiling.profile_date_range(raw_df)) == [("raw/a.csv", None, None)]
    assert sorted_column_values(profiling.profile_files(raw_df), "null_order_date") == [
        1
    ]


def test_malformed_ids_do_not_widen_key_range_filter(spark):
    existing_df = spark.range(50_000).selectExpr(
        "format_string('SO-%06d', id) AS order_id"
    )
    ids = [
        None,
        "",
        "  SO-060001",
        "so-060002",
        "'\\",
        "SO-000007",
        *(f"SO-{60_000 + n:06d}" for n in range(3000)),
    ]
    batch_keys = primary_key.BatchKeys.of(make_raw_df(spark, *map(sale, ids)))
    assert batch_keys.near(existing_df).count() == 1
    assert batch_keys.near(batch_keys.ids).count() == len(ids) - 1
    assert sorted_column_values(batch_keys.find_in(existing_df), "order_id") == [
        "SO-000007"
    ]


def test_key_ranges_cover_batch_with_more_prefixes_than_ranges(spark):
    for count in (99, 399, 799):
        batch_keys = primary_key.BatchKeys.of(
            make_raw_df(spark, *(sale(chr(0x4E00 + n) + "-001") for n in range(count)))
        )
        assert batch_keys.near(batch_keys.ids).count() == count
