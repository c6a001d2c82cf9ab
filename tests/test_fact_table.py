"""Tests that fact table loads are atomic, idempotent and safe to run concurrently."""

import time
from datetime import date, timedelta
from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyarrow import parquet

from tests.builders import make_fact_df, order, make_raw_df, sale
from tests.comparison import assert_tables_equal, rows_of, sorted_column_values
from tillhouse.operators.constraints import loadable_orders
from tillhouse.plans import maintenance
from tillhouse.plans.runs import Run
from tillhouse.runtime.locks import table_lock
from tillhouse.runtime.parallel import run_concurrently
from tillhouse.sources import fact_table
from tillhouse.sources.fact_table import FactTable, fact_table_load
from tillhouse.sources.key_index import KeyIndex


@pytest.fixture(params=[0, 4], ids=["plain", "bucketed"])
def table(request, sandbox):
    return sandbox.empty_fact_table(request.param)


def test_append_resolves_columns_by_name_and_is_idempotent(spark, table):
    df = make_fact_df(spark, order("A"), order("A"))
    for _ in range(2):
        table.append(df.select(*reversed(df.columns)), "first")
    assert_tables_equal(table.read(), df)


def test_failed_load_is_not_visible_until_retried(spark, table, crash_once):
    incoming_df = loadable_orders(make_raw_df(spark, sale("A"), sale("B")))
    crash_once(table, "_publish")
    with pytest.raises(RuntimeError, match="staged crash"):
        table.append_new(incoming_df, "first")
    assert table.read().isEmpty()
    table.append_new(incoming_df, "first")
    assert sorted_column_values(table.read(), "order_id") == ["A", "B"]


def test_load_skips_keys_committed_by_concurrent_load(spark, table, monkeypatch):
    original_stage = table._stage

    def stage_then_commit_concurrent_load(df, load_id):
        original_stage(df, load_id)
        FactTable(spark, table.name).append_new(
            loadable_orders(make_raw_df(spark, sale("B"), sale("C"))), "fast"
        )

    monkeypatch.setattr(table, "_stage", stage_then_commit_concurrent_load)
    table.append_new(loadable_orders(make_raw_df(spark, sale("A"), sale("B"))), "slow")
    assert rows_of(table.with_load_ids().select("order_id", "load_id")) == [
        ("A", "slow"),
        ("B", "fast"),
        ("C", "fast"),
    ]


def test_interrupted_upsert_loses_no_data_and_completes_on_retry(
    spark, sandbox, table, crash_once
):
    table.append(make_fact_df(spark, order("A"), order("A"), order("B")), "first")
    table.append(make_fact_df(spark, order("A")), "emptied")
    table.append(make_fact_df(spark, order("U")), "untouched")
    untouched_file = table.read("untouched").selectExpr("input_file_name()").first()
    raw_df = make_raw_df(
        spark, sale("A"), sale("A", "raw/z.csv", region=None), sale("C")
    )
    run = Run.start(sandbox.root)

    crash_once(table, "_remove")
    with pytest.raises(RuntimeError, match="staged crash"):
        maintenance.upsert_facts(raw_df, table, run)
    assert set(sorted_column_values(table.read(), "order_id")) >= {"A", "B", "U"}
    for _ in range(2):
        assert rows_of(
            maintenance.upsert_facts(raw_df, table, run).select(
                "order_id", "region", "merge_action"
            )
        ) == [
            ("A", None, "updated"),
            ("B", "North", "kept"),
            ("C", "North", "inserted"),
            ("U", "North", "kept"),
        ]
    assert (
        table.read("untouched").selectExpr("input_file_name()").first()
        == untouched_file
    )


def test_lock_blocks_other_runs_and_can_be_reacquired_on_retry(spark, sandbox):
    name = sandbox.table_name()
    spark.sql(f"CREATE VIEW {name}_lock COMMENT 'dead' AS SELECT 1 AS held")
    with pytest.raises(TimeoutError, match="run dead holds"), table_lock(
        spark, name, "other", wait_seconds=0.1
    ):
        pass
    with table_lock(spark, name, "dead", wait_seconds=0.1):
        pass
    with table_lock(spark, name, "other", wait_seconds=0.1):
        pass


def test_retry_of_committed_load_releases_only_its_own_lock(spark, sandbox):
    table = sandbox.empty_fact_table()
    incoming_df = loadable_orders(make_raw_df(spark, sale("A")))
    for load_id in ("other", "killed"):
        table.append_new(incoming_df, load_id)
    spark.sql(f"CREATE VIEW {table.name}_lock COMMENT 'killed' AS SELECT 1 AS held")
    table.append_new(incoming_df, "other")
    assert spark.catalog.tableExists(f"{table.name}_lock")
    table.append_new(incoming_df, "killed")
    assert not spark.catalog.tableExists(f"{table.name}_lock")


def test_lock_is_exclusive_across_concurrent_writers(spark, sandbox):
    name, active_holders = sandbox.table_name(), []

    def acquire_lock_repeatedly(holder):
        for _ in range(10):
            with table_lock(spark, name, holder):
                active_holders.append(holder)
                time.sleep(0.005)
                assert active_holders == [holder]
                active_holders.pop()

    run_concurrently(
        spark, *(partial(acquire_lock_repeatedly, f"writer-{i}") for i in range(8))
    )


def test_reset_replaces_existing_rows(spark, sandbox):
    name = sandbox.table_name()
    fact_table_load(make_fact_df(spark, order("A")), name, sandbox.root, "first")
    table = fact_table_load(
        make_fact_df(spark, order("B")), name, sandbox.root, "first", reset=True
    )
    assert sorted_column_values(table.read(), "order_id") == ["B"]


def make_unclustered_orders(spark, prefix):
    days = [date(2024, 1, 1) + timedelta(i * 37 % 90) for i in range(60)]
    rows = [
        sale(f"{prefix}{i}", customer_id=f"C{i % 7}", order_date=str(day))
        for i, day in enumerate(days)
    ]
    return make_raw_df(spark, *rows)


def assert_clustered(table):
    """Assert that every data file is sorted by order date and each of the seven customers is in exactly one bucket."""
    customer_buckets = set()
    for path in Path(urlparse(table.location).path).rglob("*.parquet"):
        columns = parquet.ParquetFile(path).read().to_pydict()
        assert columns["order_date"] == sorted(columns["order_date"])
        customer_buckets |= {
            (customer, int(path.name.split("_")[-1][:5]))
            for customer in columns["customer_id"]
        }
    assert sorted(customer for customer, _ in customer_buckets) == [
        f"C{i}" for i in range(7)
    ]


def test_new_table_is_clustered_and_reset_preserves_bucketing(spark, sandbox):
    df = loadable_orders(make_unclustered_orders(spark, "A"))
    assert_clustered(
        fact_table_load(df, sandbox.table_name("new"), sandbox.root, "first")
    )
    reset_table = fact_table_load(
        df, sandbox.empty_fact_table(buckets=3).name, sandbox.root, "first", reset=True
    )
    assert reset_table.buckets == 3
    assert_clustered(reset_table)


def test_clustered_load_evaluates_input_once(spark, sandbox, counted):
    table = sandbox.empty_fact_table(buckets=4)
    df, read_counter = counted(loadable_orders(make_unclustered_orders(spark, "A")))
    table.append(df, "first")
    assert read_counter.value == table.read().count() == 60
    assert_clustered(table)


@pytest.mark.parametrize("buckets", [1, 4])
def test_skewed_customer_is_written_by_multiple_tasks(
    spark, sandbox, configure, buckets
):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k"})
    ids_df = spark.range(8000, numPartitions=8).selectExpr(
        "string(id) AS order_id", "int(id * 37 % 90) AS day"
    )
    defaults_df = (
        make_fact_df(spark, order("A")).drop("order_id", "order_date").hint("broadcast")
    )
    table = sandbox.empty_fact_table(buckets)
    table.append(
        ids_df.selectExpr(
            "order_id", "DATE '2024-01-01' + day AS order_date"
        ).crossJoin(defaults_df),
        "first",
    )
    paths = list(Path(urlparse(table.location).path).rglob("*.parquet"))
    dates_per_file = [
        parquet.ParquetFile(path).read()["order_date"].to_pylist() for path in paths
    ]
    assert (
        sum(map(len, dates_per_file)) == 8000 and max(map(len, dates_per_file)) <= 2000
    )
    assert all(dates == sorted(dates) for dates in dates_per_file)
    assert len({path.name.split("_")[-1][:5] for path in paths}) == 1


def test_clustered_load_preserves_null_keys_and_duplicates_and_accepts_empty_input(
    spark, sandbox
):
    table = sandbox.empty_fact_table(buckets=4)
    null_key_order = order(None, customer_id=None) | {"order_date": None}
    df = make_fact_df(
        spark,
        null_key_order,
        null_key_order,
        order("A"),
        order("A"),
        order("", customer_id=""),
    )
    table.append(df, "odd")
    table.append(make_fact_df(spark), "empty")
    assert table.loads() == {"odd", "empty"}
    assert_tables_equal(table.read(), df)


def append_orders(table, load_id, *order_ids):
    table.append_new(
        loadable_orders(make_raw_df(table.spark, *map(sale, order_ids))), load_id
    )


def test_large_load_key_check_does_not_shuffle_key_index(
    spark, sandbox, as_at_scale, monkeypatch, capsys
):
    table = sandbox.empty_fact_table(buckets=3)
    write = fact_table.write_parquet
    table.append(make_fact_df(spark, order("A"), order("B")), "history")
    monkeypatch.setattr(
        fact_table, "write_parquet", lambda df, path: df.explain() or write(df, path)
    )
    append_orders(table, "large", "B", "C")
    plan_above_scan, scan_plan = capsys.readouterr().out.split("FileScan parquet", 1)
    assert table.keys.name in scan_plan and "Bucketed: true" in scan_plan
    assert "SortMergeJoin" in plan_above_scan and "Exchange" not in plan_above_scan
    assert sorted_column_values(table.read(), "order_id") == ["A", "B", "C"]


def test_key_index_compacts_and_stays_accurate_without_listing_loads(
    spark, sandbox, monkeypatch
):
    table = sandbox.empty_fact_table()
    monkeypatch.setattr(fact_table, "SEGMENTS_PER_LEVEL", 2)
    monkeypatch.delattr(FactTable, "loads")
    for i in range(5):
        append_orders(table, f"load-{i}", *(f"O{j}" for j in range(i + 1)))
    assert sorted(segment.level for segment in table.keys.segments()) == [0, 2]
    assert sorted_column_values(table.read(), "order_id") == [f"O{i}" for i in range(5)]


def test_missing_key_index_is_rebuilt(spark, sandbox):
    table = sandbox.empty_fact_table()
    table.append(make_fact_df(spark, order("A")), "history")
    spark.sql(f"DROP TABLE {table.keys.name}")
    append_orders(FactTable.create(spark, table.name, sandbox.root), "next", "A", "B")
    assert sorted_column_values(table.read(), "order_id") == ["A", "B"]


def test_replay_after_compaction_adds_no_duplicates(spark, table, crash_once):
    append_orders(table, "first", "A")
    table.append(make_fact_df(spark, order("B")), "second")
    crash_once(table, "_publish", after=True)
    with pytest.raises(RuntimeError, match="staged crash"):
        table.compact("gathered")
    table.compact("gathered")
    table.append(make_fact_df(spark, order("B")), "second")
    append_orders(table, "third", "A", "B", "C")
    expected = [
        ("A", "raw/a.csv", "gathered"),
        ("B", None, "gathered"),
        ("C", "raw/a.csv", "third"),
    ]
    assert (
        rows_of(
            table.with_sources(table.loads()).select(
                "order_id", "source_file", "load_id"
            )
        )
        == expected
    )


def test_large_load_detects_duplicates_during_index_lookup(
    spark, sandbox, as_at_scale, counted
):
    table = sandbox.empty_fact_table()
    table.append(make_fact_df(spark, order("old")), "history")
    incoming_df = make_raw_df(
        spark,
        sale("old"),
        sale("new"),
        *(sale("shared", f"raw/{name}.csv") for name in "cba"),
    )
    counted_df, read_counter = counted(incoming_df)
    check = table.check_keys(counted_df, "large", f"{sandbox.root}/taken")
    reads_after_check = read_counter.value
    new_orders = rows_of(
        check.new_orders(incoming_df).select("order_id", "source_file")
    )
    assert new_orders == [("new", "raw/a.csv"), ("shared", "raw/a.csv")]
    assert read_counter.value == reads_after_check


def test_hot_key_rows_are_limited_map_side_before_index_lookup(
    spark, sandbox, as_at_scale, written_plans
):
    table = sandbox.empty_fact_table()
    table.append(make_fact_df(spark, order("old")), "history")
    ids_df = spark.range(1000).selectExpr(
        "if(id % 5 = 0, 'hot', string(id)) AS order_id"
    )
    assert sorted_column_values(
        table.check_keys(ids_df, "large", f"{sandbox.root}/taken").doubtful, "order_id"
    ) == ["hot", "hot"]
    assert "row_number(), 2, Partial" in written_plans[-1]


def test_delete_from_clustered_table_does_not_shuffle_remaining_rows(
    spark, sandbox, written_plans
):
    table = sandbox.empty_fact_table(buckets=4)
    table.append(loadable_orders(make_unclustered_orders(spark, "A")), "first")
    written_plans.clear()
    table.delete(
        spark.createDataFrame([("A1", "first")], "order_id string, load_id string")
    )
    assert "Exchange" not in written_plans[0]
    assert table.read().count() == 59
    assert_clustered(table)


def test_concurrent_large_loads_build_key_index_once(
    spark, sandbox, as_at_scale, monkeypatch
):
    table = sandbox.empty_fact_table()
    raw_df = make_raw_df(spark, sale("old"), sale("new"))
    table.append(make_fact_df(spark, order("old")), "history")
    levels, write = [], KeyIndex.write
    monkeypatch.setattr(
        KeyIndex,
        "write",
        lambda index, ids_df, level: levels.append(level)
        or write(index, ids_df, level),
    )
    checks = run_concurrently(
        spark,
        *(
            partial(table.check_keys, raw_df, name, f"{sandbox.root}/{name}")
            for name in "abc"
        ),
    )
    assert (
        [sorted_column_values(check.taken, "order_id") for check in checks],
        levels,
    ) == ([["old"]] * 3, [1])
