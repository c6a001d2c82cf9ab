"""Tests for batch job outputs and idempotency: a retry must produce the same result as an uninterrupted run."""

import json
from datetime import date, timedelta

import pytest

from tests.builders import (
    NOON_UTC,
    csv_bytes,
    make_fact_df,
    make_df,
    make_notification_payload,
    order,
    make_raw_df,
    sale,
    upload,
)
from tests.comparison import assert_tables_equal, rows_of, sorted_column_values
from tillhouse.analytics import views
from tillhouse.operators.routing import quality_report_scan
from tillhouse.plans import refresh, runs, validation
from tillhouse.plans.dispatch import dispatch_files, dispatch_uploads
from tillhouse.plans.diverted import check_diverted_files
from tillhouse.plans.etl import run_etl
from tillhouse.plans.runs import Run
from tillhouse.sources.landing import file_manifest

# Rows for two files that pass validation and one that is diverted. The data quality issues are synthetic.
FILES = [
    *(sale(order_id, "raw/a.csv") for order_id in ("twice", "twice", "shared")),
    *(sale(order_id, "raw/b.csv") for order_id in ("stored", "shared", None)),
    sale("corrected", "raw/b.csv", quantity="0"),
    *(sale(order_id, "raw/c.csv") for order_id in ("shared", "corrected")),
]


@pytest.fixture
def table(spark, sandbox):
    table = sandbox.empty_fact_table()
    table.append(make_fact_df(spark, order("stored")), "history")
    return table


def stored(spark, root, zone):
    return spark.read.load(
        f"{root}/{zone}", "json" if zone in (runs.REPORTS, runs.AUDIT) else "parquet"
    )


# Object key -> (content, expected read status, expected number of skipped lines).
UPLOADS = {
    "raw/blank.json": (b" \r\n\n", "empty", 0),
    "raw/cut.parquet": (b"PAR1 cut off", "unreadable", 0),
    "raw/empty.parquet": (b"", "empty", 0),
    "raw/header.csv": (csv_bytes(), "ok", 0),
    "raw/keyless.csv": (b"region\nNorth\n", "no_key", 0),
    "raw/latin.csv": (b"order_id\ncaf\xe9\n", "not_utf8", 0),
    "raw/marked.csv": (b"\xef\xbb\xbf\r\n", "empty", 0),
    "raw/noise.json": (b"x\n[]\n", "unreadable", 2),
    "raw/torn.json": (b'{"order_id": "A"}\n\n{"order_id', "partial", 1),
}


@pytest.fixture
def uploads(tmp_path):
    return upload(tmp_path, {key: content for key, (content, *_) in UPLOADS.items()})


def test_validation_records_report_or_error_for_every_upload(spark, sandbox, uploads):
    results = rows_of(
        validation.validate_landing(spark, uploads, Run.start(sandbox.root))
    )
    assert [row[:3] for row in results] == [
        (key, *expected) for key, (_, *expected) in UPLOADS.items()
    ]
    validated = {row[0]: row[3:] for row in results if row[3] != "ERROR"}
    assert validated == {
        "raw/header.csv": ("PASSED", 0, 0, 0, "", None),
        "raw/torn.json": ("PASSED", 1, 0, 0, "", None),
    }
    assert all(
        row[4:8] == (None,) * 4 and row[8] for row in results if row[0] not in validated
    )
    assert sorted_column_values(
        stored(spark, sandbox.root, runs.REPORTS), "file_name"
    ) == list(validated)


def test_dispatch_uses_most_recently_written_report(spark, sandbox):
    files_df = spark.createDataFrame(
        [("raw/a.csv", 1.0), ("raw/b.csv", 1.0)],
        "source_file string, file_size_mb double",
    )

    def dispatch_and_collect_audit():
        audit_df = dispatch_uploads(files_df, Run.start(sandbox.root))
        return [
            row[1:]
            for row in rows_of(
                audit_df.select(
                    "input_file", "report_run", "validation_status", "total_rows"
                )
            )
        ]

    assert dispatch_and_collect_audit() == [(None, "UNKNOWN", 0)] * 2
    first_reports_df = validation.validate_rows(
        make_raw_df(spark, sale("A")), Run.start(sandbox.root, "first", NOON_UTC)
    )
    assert rows_of(
        quality_report_scan(first_reports_df).select("readable", "validation_status")
    ) == [(True, "PASSED")]
    backdated_run = Run.start(sandbox.root, "again", NOON_UTC - timedelta(9))
    validation.validate_rows(make_raw_df(spark, sale("A"), sale("A")), backdated_run)
    assert dispatch_and_collect_audit() == [
        ("again", "WARNING", 2),
        (None, "UNKNOWN", 0),
    ]


def test_etl_overwrites_snapshot_and_appends_to_table(spark, sandbox, tmp_path):
    path = (
        upload(
            tmp_path,
            {"sales.csv": csv_bytes(sale("A"), sale("A"), sale(None), sale("B"))},
        )
        + "/sales.csv"
    )
    for _ in range(2):
        result = run_etl(
            spark, "nightly", path, sandbox.root, sandbox.table_name(), at=NOON_UTC
        )
    assert (result.raw_rows, result.processed_rows) == (4, 2)
    snapshot_df = spark.read.parquet(f"{sandbox.root}/processed_20250301_120000")
    assert sorted_column_values(snapshot_df, "order_id") == ["A", "B"]
    assert_tables_equal(
        spark.table(sandbox.table_name()), snapshot_df.union(snapshot_df)
    )


def test_dispatch_writes_audit_record_and_metrics_idempotently(spark, sandbox):
    event = {
        "event_id": 1,
        "event_time": NOON_UTC,
        "payload": make_notification_payload("raw/a.csv", "raw/a.csv"),
    }
    listing_df = make_df(
        spark,
        "store_objects",
        [{"object_key": "raw/a.csv", "size_bytes": 2**21, "modified_at": NOON_UTC}],
    )
    run = Run.start(sandbox.root)
    for _ in range(2):
        dispatch_files(
            make_df(spark, "file_events", [event, event]),
            make_df(spark, "report_docs", []),
            listing_df,
            run,
        )
    assert sorted_column_values(
        stored(spark, run.root, runs.AUDIT), "validation_status"
    ) == ["UNKNOWN"]
    metrics_df = stored(spark, run.root, runs.METRICS).select("metric", "value")
    assert rows_of(metrics_df) == [("FileSizeProcessed", 2.0), ("RowsProcessed", 0.0)]


def test_quality_job_recommends_action_for_each_diverted_file(spark, sandbox):
    conflicting_rows = [
        sale("A", "raw/conflict.csv", region=region) for region in ("North", None)
    ]
    raw_df = make_raw_df(
        spark, *FILES, *conflicting_rows, sale("A", "raw/void.csv", sales_amount="0")
    )
    run = Run.start(sandbox.root)
    findings_df = check_diverted_files(raw_df, run).select(
        "source_file", "exact_copies", "conflicting_versions", "advice"
    )
    expected = [
        ("raw/a.csv", 1, 0, "release"),
        ("raw/conflict.csv", 0, 1, "correct"),
        ("raw/void.csv", 0, 0, "resend"),
    ]
    assert rows_of(findings_df) == expected
    assert sorted_column_values(stored(spark, run.root, runs.EXAMINED), "order_id") == [
        "A",
        "shared",
        "twice",
    ]


def test_monthly_refresh_writes_only_affected_groups(spark, sandbox):
    existing_df = make_fact_df(
        spark, order("A", category=None), order("B", date(2024, 5, 1))
    )
    new_df = make_fact_df(
        spark, order("A", category=None, sales_amount=1), order("C", date(2023, 1, 1))
    )
    summary = refresh.monthly_summary(spark, sandbox.root)
    refresh.refresh_monthly_revenue(summary, existing_df, None, 0)
    for batch_id in (1, 1, 2):
        refresh.refresh_monthly_revenue(
            summary, existing_df.union(new_df), new_df, batch_id
        )
    assert rows_of(summary.changes(1).select("year", "month", "first_batch")) == [
        (2023, 1, 1),
        (2024, 3, 0),
    ]
    assert_tables_equal(
        summary.read().drop("first_batch", "last_batch"),
        views.monthly_revenue_view(existing_df.union(new_df)),
    )


def test_merge_customer_load_is_idempotent(spark, sandbox):
    existing_df = make_fact_df(
        spark,
        order("A"),
        order("B"),
        order("C", customer_id="idle", revenue=None, sales_amount=None),
    )
    late_df = make_fact_df(spark, order("D", date(2020, 1, 1), sales_amount=3))
    summary = refresh.customer_summary(spark, sandbox.root)
    as_of = date(2025, 1, 1)
    for load_number, load_df in [
        (0, existing_df),
        (1, late_df),
        (1, late_df),
        (0, existing_df),
    ]:
        refresh.merge_customer_load(summary, load_df, load_number)
    actual_df = refresh.stored_customer_analytics(summary, as_of).drop("last_load")
    assert_tables_equal(
        actual_df, views.customer_analytics_view(existing_df.union(late_df), as_of)
    )
