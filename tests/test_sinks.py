"""Test databases, snapshots, stored summaries and working directories."""

from dataclasses import replace
from datetime import date
from unittest.mock import Mock

import pytest

from tests.builders import NOON_UTC, make_fact_df, order, make_raw_df, sale
from tests.comparison import assert_tables_equal, rows_of
from tillhouse.operators.cleaning import sales_etl
from tillhouse.runtime import folders, workspace
from tillhouse.runtime.parallel import run_concurrently
from tillhouse.schemas import FACT_COLUMNS, PROCESSED_SCHEMA
from tillhouse.sources.snapshots import compact_snapshots, parquet_snapshot


def test_compaction_limits_rows_per_file_and_is_idempotent(spark, sandbox):
    fact_df = make_fact_df(
        spark,
        *(order(f"O{number}") for number in range(4)),
        order("late", date(1999, 12, 31)),
    )
    for name in ("first", "second"):
        fact_df.write.parquet(f"{sandbox.root}/snapshots/{name}")
    for _ in range(2):
        compacted_df = compact_snapshots(
            spark, f"{sandbox.root}/snapshots", sandbox.table_name(), sandbox.root, 5
        )
        assert_tables_equal(compacted_df.select(*FACT_COLUMNS), fact_df.union(fact_df))
    rows_per_file_df = (
        compacted_df.groupBy("order_year", "_metadata.file_name")
        .count()
        .drop("file_name")
    )
    assert rows_of(rows_per_file_df) == [(1999, 2), (2024, 3), (2024, 5)]


def test_compaction_supports_etl_snapshots(spark, sandbox):
    cleaned_df = sales_etl(make_raw_df(spark, sale("A"), sale("B", order_date=None)))
    snapshot_dir = f"{sandbox.root}/runs"
    parquet_snapshot(cleaned_df, snapshot_dir, NOON_UTC)
    compacted_df = compact_snapshots(
        spark, snapshot_dir, sandbox.table_name(), sandbox.root, schema=PROCESSED_SCHEMA
    )
    assert rows_of(compacted_df.select("order_id", "order_year", "revenue")) == [
        ("A", 2024, 36.0),
        ("B", None, 36.0),
    ]
    with pytest.raises(ValueError, match="its own output"):
        compact_snapshots(spark, snapshot_dir, sandbox.table_name(), snapshot_dir)


def test_compaction_does_not_overwrite_managed_table(spark, sandbox):
    spark.range(3).write.saveAsTable(sandbox.table_name())
    with pytest.raises(ValueError, match="no earlier compaction"):
        compact_snapshots(
            spark, f"{sandbox.root}/runs", sandbox.table_name(), sandbox.root
        )
    assert spark.table(sandbox.table_name()).count() == 3


def test_cleanup_removes_only_workspace_owned_directories(spark, monkeypatch):
    monkeypatch.setattr(workspace, "_own_folders", set())
    external_dir = f"{workspace.shared_root(spark)}/foreign"
    working_dir = workspace.new_folder(spark, "kept")
    with workspace.scratch_folder(spark, "brief") as scratch_dir:
        for path in (external_dir, working_dir, scratch_dir):
            folders.make_folder(spark, path)
    assert [
        folders.exists(spark, path) for path in (external_dir, working_dir, scratch_dir)
    ] == [True, True, False]
    workspace.clear_workspace(spark)
    assert [folders.exists(spark, path) for path in (external_dir, working_dir)] == [
        True,
        False,
    ]


def test_shared_root_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_root(mock_spark)


@pytest.mark.parametrize("name", ["", "..", "a/b", "_hidden", "x'; --"])
def test_unsafe_path_segments_are_rejected(name):
    with pytest.raises(ValueError):
        folders.validate_path_segment(name)


def test_run_concurrently_finishes_all_actions_before_raising(spark):
    second_action = Mock()
    with pytest.raises(KeyError):
        run_concurrently(spark, Mock(side_effect=KeyError), second_action, at_once=1)
    second_action.assert_called_once()
