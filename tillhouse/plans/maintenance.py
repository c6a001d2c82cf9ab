"""Fact table maintenance jobs: upsert, file withdrawal, primary key repair and full rebuild."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.views import create_catalog_views
from tillhouse.operators.constraints import loadable_orders, split_by_constraints
from tillhouse.operators.lookups import Lookup
from tillhouse.operators.ordering import first_per_key
from tillhouse.operators.primary_key import repair_keys
from tillhouse.operators.sieves import Sieve
from tillhouse.plans.ingest import load_facts
from tillhouse.plans.runs import SNAPSHOTS, WITHDRAWN, WITHDRAWN_FILES, Run
from tillhouse.runtime.folders import read_recursive, write_once
from tillhouse.schemas import PROCESSED_SCHEMA
from tillhouse.sources.fact_table import FactTable


def upsert_facts(raw_df: DataFrame, table: FactTable, run: Run) -> DataFrame:
    """Upsert raw files into the table. For each order, the row whose `source_file` sorts last wins.

    Returns the whole table, with a `merge_action` of `updated`, `inserted` or `kept`.
    """
    latest_df = first_per_key(
        loadable_orders(raw_df, run.at), ["order_id"], [F.desc("source_file")]
    )
    updated_df = (
        table.merge(latest_df, run.run_id)
        .select("order_id", F.lit("updated").alias("merge_action"))
        .distinct()
    )
    merged_df = (
        table.read(run.run_id)
        .join(updated_df, "order_id", "left")
        .fillna({"merge_action": "inserted"})
    )
    unchanged_df = (
        table.with_load_ids().filter(F.col("load_id") != run.run_id).drop("load_id")
    )
    return unchanged_df.withColumn("merge_action", F.lit("kept")).unionByName(merged_df)


def withdraw_files(table: FactTable, files_df: DataFrame, run: Run) -> DataFrame:
    """Roll back the rows loaded from the given `source_file`s, and store and return the deleted rows.

    Each deleted order is backfilled from the first non-withdrawn file that contains it, using the
    snapshots under the run's root. Replacements are appended before the delete, so a failure in
    between loses no data, and a rerun with the same run id completes the withdrawal.
    """
    with table.locked(run.run_id):
        requested_files = Lookup.of(
            write_once(
                files_df.select("source_file").distinct(), run.folder(WITHDRAWN_FILES)
            )
        )
        fact_df = table.with_sources(table.loads())
        withdrawn_df = write_once(
            requested_files.join(fact_df, "source_file", "semi").select(
                fact_df.columns
            ),
            run.folder(WITHDRAWN),
        )
        candidates_df = read_recursive(
            table.spark,
            f"{PROCESSED_SCHEMA}, source_file string",
            f"{run.root}/{SNAPSHOTS}",
        )
        all_withdrawn_files = Lookup.of(
            read_recursive(
                table.spark, "source_file string", f"{run.root}/{WITHDRAWN_FILES}"
            )
        )
        candidates_df, _ = Sieve.of(withdrawn_df, "order_id").split(
            candidates_df, "order_id"
        )
        candidates_df = all_withdrawn_files.join(candidates_df, "source_file", "anti")
        loadable_df, _ = split_by_constraints(
            Lookup.of(withdrawn_df.select("order_id")).join(
                candidates_df, "order_id", "semi"
            )
        )
        table.append(
            first_per_key(
                loadable_df, ["order_id"], ["source_file", "processed_timestamp"]
            ),
            run.run_id,
        )
        table.delete(withdrawn_df.select("source_file", "load_id").distinct())
    return withdrawn_df.drop("load_id")


def repair_fact_keys(fact_df: DataFrame, target: FactTable, load_id: str) -> DataFrame:
    """Write each order's first-loaded row to an empty table. Return those rows with totals for removed duplicates."""
    target.append(repair_keys(fact_df), load_id)
    return target.written_by(
        load_id, "removed_rows bigint", "removed_revenue decimal(22,2)"
    )


def rebuild_warehouse(
    raw_df: DataFrame,
    table_name: str,
    run: Run,
    num_buckets: int | None = None,
    as_of: date | None = None,
) -> FactTable:
    """Drop the fact table, recreate it bucketed by customer, reload it and create its views."""
    table = FactTable.create(
        raw_df.sparkSession, table_name, run.root, num_buckets, reset=True
    )
    load_facts(raw_df, table, run)
    create_catalog_views(table.spark, table_name, as_of)
    return table
