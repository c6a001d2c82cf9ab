"""Tests for audits on small datasets with synthetic data quality issues and hand-computed expected results."""

from datetime import timedelta
from decimal import Decimal

from tests.builders import NOON_UTC, make_fact_df, make_df, order, make_raw_df, sale
from tests.comparison import rows_of
from tillhouse.audits import facts, feeds, loads


def test_integrity_audit_includes_rules_with_no_violations(spark):
    fact_df = make_fact_df(
        spark,
        order("A"),
        order("A"),
        order("B", sales_amount=None),
        order("C", month=None),
    )
    assert dict(
        rows_of(facts.fact_integrity_audit(fact_df).select("rule", "violating_rows"))
    ) == {
        "primary_key": 2,
        "positive_quantity": 0,
        "positive_amount": 0,
        "revenue_formula": 1,
        "calendar": 1,
        "amount_matches_price": 0,
    }


def test_price_outliers_differ_from_exact_median_by_more_than_factor_of_five(spark):
    prices = ["0.89", "0.90", "4.00", "5.00", "22.50", "22.51"]
    low_volume_orders = [
        order("rare", product_id="P2", unit_price=price) for price in (1, 1, 1, 99)
    ]
    outliers_df = facts.price_outliers(
        make_fact_df(
            spark,
            *(order(price, unit_price=price) for price in prices),
            *low_volume_orders,
        )
    )
    expected = [("0.89", Decimal("4.5"), "low"), ("22.51", Decimal("4.5"), "high")]
    assert (
        rows_of(outliers_df.select("order_id", "median_price", "direction")) == expected
    )


def test_resent_orders_are_compared_by_value(spark):
    raw_df = make_raw_df(
        spark,
        sale("same", unit_price="4", quantity="3.0"),
        sale("changed", quantity="4", region=None),
    )
    changes_df = facts.resent_order_changes(
        raw_df, make_fact_df(spark, order("same"), order("changed"))
    )
    assert rows_of(changes_df) == [
        ("raw/a.csv", "changed", "quantity,region", 36, 48, 12)
    ]


def test_cross_file_duplicates_are_compared_as_strings(spark):
    duplicates = [
        sale("copy", "a"),
        sale("copy", "b"),
        sale("one file"),
        sale("one file"),
    ]
    raw_df = make_raw_df(
        spark,
        *duplicates,
        sale("conflict", "a", region=None),
        sale("conflict", "b", region=""),
    )
    cross_file_df = feeds.cross_file_duplicates(raw_df).select(
        "order_id", "conflicting"
    )
    assert rows_of(cross_file_df) == [("conflict", True), ("copy", False)]


def test_file_groups_are_transitive_and_ignore_null_ids(spark):
    ids_by_file = {
        "a": ["X", None],
        "b": ["X", "X", "Y"],
        "c": ["Y"],
        "d": [None, "Z", "Z"],
    }
    raw_df = make_raw_df(
        spark,
        *(
            sale(order_id, name)
            for name, ids in ids_by_file.items()
            for order_id in ids
        ),
    )
    expected = [("a", "a", 3, 1), ("b", "a", 3, 2), ("c", "a", 3, 1), ("d", "d", 1, 0)]
    assert rows_of(feeds.overlapping_file_groups(raw_df)) == expected


def test_quarantine_impact_excludes_orders_already_loaded_or_in_valid_files(spark):
    ids_by_file = {
        "a": ["lost", "lost", "stored", "passes"],
        "b": ["lost", "lost"],
        "c": ["passes"],
    }
    raw_df = make_raw_df(
        spark,
        *(
            sale(order_id, name)
            for name, ids in ids_by_file.items()
            for order_id in ids
        ),
    )
    impact_df = feeds.quarantine_impact(raw_df, make_fact_df(spark, order("stored")))
    assert rows_of(impact_df) == [("a", 4, 3, 1, 36), ("b", 2, 1, 0, 0)]


def test_volume_anomaly_baseline_uses_prior_non_null_row_counts(spark):
    row_counts = [10, 10, 10, 20, 900, None, 0, 31, 4]
    audit_rows = [
        {
            "run_id": f"r{n}",
            "input_file": "raw/day/web/a.csv",
            "triggered_at": NOON_UTC + timedelta(n),
            "total_rows": count,
        }
        for n, count in enumerate(row_counts)
    ]
    anomalies_df = loads.load_volume_anomalies(make_df(spark, "load_audit", audit_rows))
    assert rows_of(anomalies_df.select("total_rows", "usual_rows", "anomaly")) == [
        (4, 15.0, "drop"),
        (31, 10.0, "spike"),
    ]


def test_recent_job_runs_preserves_multiline_error_message(spark):
    run = {"run_id": "r", "started_at": NOON_UTC, "error_message": "Lost\n  at step 1"}
    assert (
        loads.recent_job_runs(make_df(spark, "job_runs", [run])).first().error_message
        == "Lost\n  at step 1"
    )


def test_concurrency_treats_adjacent_runs_as_disjoint_and_splits_at_midnight(spark):
    spans = [(0, 1), (1, 1), (1.5, 1), (11, 2), (3, 0), (3, None)]
    runs = [
        {
            "started_at": NOON_UTC + timedelta(hours=offset),
            "execution_seconds": n and n * 3600,
        }
        for offset, n in spans
    ]
    midnight = NOON_UTC + timedelta(hours=12)
    assert rows_of(loads.job_run_concurrency(make_df(spark, "job_runs", runs))) == [
        (NOON_UTC.date(), 4, 2, NOON_UTC + timedelta(hours=1.5), 3.5 * 3600, 8 * 3600),
        (midnight.date(), 1, 1, midnight, 3600, 2 * 3600),
    ]
