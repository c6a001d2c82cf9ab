"""End-to-end tests that run CLI commands in sequence, as an operator would."""

from pathlib import Path

import pytest

from tests.builders import (
    NOON_UTC,
    csv_bytes,
    make_fact_df,
    make_df,
    make_notification_payload,
    order,
    sale,
    upload,
)
from tests.comparison import rows_of, sorted_column_values
from tillhouse import cli
from tillhouse.datasets.catalogue import all_queries
from tillhouse.sources.fact_table import FactTable


@pytest.fixture
def command(spark):
    return lambda line: cli.execute(spark, cli.build_parser().parse_args(line.split()))


@pytest.fixture
def landing(tmp_path):
    files = {
        "raw/good.csv": csv_bytes(sale("A")),
        "raw/repeats.csv": csv_bytes(sale("B"), sale("B")),
    }
    return upload(tmp_path / "landing", files)


def test_ingest_examine_upsert_and_report(
    spark, sandbox, command, landing, tmp_path, capsys
):
    table = sandbox.table_name()
    common_args = f"--landing {landing} --output {sandbox.root} --table {table}"
    command(f"ingest {common_args} --run-id nightly --at 2025-03-01T12:00")
    assert sorted_column_values(spark.table(table), "order_id") == ["A"]
    assert FactTable(spark, table).buckets

    command(f"examine nightly --output {sandbox.root}")
    assert "release" in capsys.readouterr().out

    command(f"upsert {common_args} --save {tmp_path}/merged")
    assert rows_of(spark.read.parquet(f"{tmp_path}/merged")) == [
        ("inserted", 1),
        ("updated", 1),
    ]

    command(
        f"report customer_rfm --table {table} --as-of 2024-03-16 --save {tmp_path}/rfm"
    )
    assert rows_of(spark.read.parquet(f"{tmp_path}/rfm")) == [
        ("C1", 1, 2, 72, "Low Value")
    ]


def test_rebuild_then_watch(spark, sandbox, command, landing):
    common_args = (
        f"--landing {landing} --output {sandbox.root} --table {sandbox.table_name()}"
    )
    command(f"rebuild {common_args} --buckets 2")
    upload(landing, {"raw/new.csv": csv_bytes(sale("C"), sale("C"))})
    command(f"watch {common_args} --no-gate")
    assert sorted_column_values(
        spark.table(sandbox.table_name("customer_analytics")), "total_orders"
    ) == [3]


def test_validate_then_dispatch(spark, sandbox, command, landing, tmp_path):
    command(f"validate --landing {landing} --output {sandbox.root}")
    upload(landing, {"raw/unseen.csv": csv_bytes(sale("C"))})
    command(
        f"dispatch --landing {landing} --output {sandbox.root} --save {tmp_path}/audit"
    )
    statuses = rows_of(
        spark.read.parquet(f"{tmp_path}/audit").select(
            "input_file", "validation_status"
        )
    )
    assert statuses == [
        ("raw/good.csv", "PASSED"),
        ("raw/repeats.csv", "WARNING"),
        ("raw/unseen.csv", "UNKNOWN"),
    ]


def test_watch_notifications_then_compact_and_withdraw(
    spark, sandbox, command, landing, tmp_path
):
    event = {
        "event_id": 1,
        "event_time": NOON_UTC,
        "payload": make_notification_payload("raw/repeats.csv"),
    }
    make_df(spark, "file_events", [event]).write.parquet(f"{tmp_path}/events")
    common_args = f"--output {sandbox.root} --table {sandbox.table_name()}"
    command(
        f"watch --landing {landing} {common_args} --no-gate --events {tmp_path}/events"
    )
    command(f"compact {common_args} --run-id gathered")
    table = FactTable(spark, sandbox.table_name())
    assert table.buckets and rows_of(
        table.with_load_ids().select("order_id", "load_id")
    ) == [("B", "gathered")]
    command(f"withdraw raw/repeats.csv {common_args}")
    assert table.read().isEmpty()


def test_rebuild_with_missing_landing_dir_does_not_truncate_table(
    spark, sandbox, command, landing
):
    common_args = f"--output {sandbox.root} --table {sandbox.table_name()}"
    command(f"ingest --landing {landing} {common_args}")
    with pytest.raises(FileNotFoundError):
        command(f"rebuild --landing {landing}x {common_args} --buckets 2")
    assert spark.table(sandbox.table_name()).count() == 1


def test_repair_populates_new_table_and_rejects_table_in_use(spark, sandbox, command):
    source_table = sandbox.empty_fact_table()
    target_name = sandbox.table_name("repaired")
    source_table.append(
        make_fact_df(spark, order("A"), order("A"), order("B")), "history"
    )
    for _ in range(2):
        command(
            f"repair --table {source_table.name} --into {target_name} --output {sandbox.root}"
        )
    assert sorted_column_values(spark.table(target_name), "order_id") == ["A", "B"]
    assert FactTable(spark, target_name).buckets
    with pytest.raises(ValueError, match="already holds orders"):
        command(
            f"repair --table {source_table.name} --into {source_table.name} --output {sandbox.root}"
        )


def test_query_runs_on_dataset(command, awkward_data, capsys):
    command(f"query stage_counts --data {awkward_data}")
    assert "deduplicated" in capsys.readouterr().out


def test_every_query_is_documented():
    guide = (Path(__file__).parents[1] / "docs/queries.md").read_text(encoding="utf-8")
    assert [name for name in all_queries() if f"| `{name}` |" not in guide] == []
