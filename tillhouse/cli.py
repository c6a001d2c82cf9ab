"""Load sales files into a fact table, maintain it and report on it."""

import argparse
import logging
import os
import time
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import reports, views
from tillhouse.datasets.catalogue import all_queries
from tillhouse.operators.tracking import ETL_JOB
from tillhouse.plans import ingest, maintenance
from tillhouse.plans.dispatch import dispatch_uploads
from tillhouse.plans.diverted import check_diverted_files
from tillhouse.plans.etl import run_etl
from tillhouse.plans.runs import QUARANTINED, Run
from tillhouse.plans.validation import validate_landing
from tillhouse.runtime.session import session_builder
from tillhouse.runtime.workspace import clear_workspace, materialize
from tillhouse.schemas import EVENT_SCHEMA
from tillhouse.sources.database import Database
from tillhouse.sources.fact_table import FactTable
from tillhouse.sources.landing import (
    file_manifest,
    multi_format_scan,
    read_raw,
    require_landing_folder,
)
from tillhouse.streaming.batches import watch_parquet
from tillhouse.streaming.ingest import catch_up

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]

# Environment variable for each JDBC credential property. Keeps credentials off the command line.
_CREDENTIAL_ENV_VARS = {
    "user": "TILLHOUSE_DB_USER",
    "password": "TILLHOUSE_DB_PASSWORD",
}

# ID of the single load that populates a repaired table.
_REPAIR = "repair"

_REPORTS = {
    "top_products": reports.top_products,
    "monthly_revenue_trend": reports.monthly_revenue_trend,
    "regional_performance": reports.regional_performance,
    "monthly_revenue": views.monthly_revenue_view,
}
_DATED_REPORTS = {
    "customer_rfm": reports.customer_rfm,
    "customer_analytics": views.customer_analytics_view,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in a dedicated Spark session."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    builder = session_builder(f"tillhouse {args.name}")
    # Warehouse tables must persist across sessions; a query's sandbox tables must not.
    builder.config(
        "spark.sql.catalogImplementation",
        "in-memory" if args.command is _query else "hive",
    )
    with builder.getOrCreate() as spark:
        try:
            execute(spark, args)
        finally:
            clear_workspace(spark)


def execute(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a parsed command. If it returns a result, save it as Parquet or print a preview."""
    result = args.command(spark, args)
    if result is None:
        return
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.show, truncate=False)


def _etl(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean CSV input as one batch, write a snapshot and append the rows to a table."""
    credentials = {
        name: os.environ[env_var]
        for name, env_var in _CREDENTIAL_ENV_VARS.items()
        if env_var in os.environ
    }
    database = Database(args.jdbc_url, credentials) if args.jdbc_url else None
    run_etl(
        spark,
        args.job_name,
        args.input,
        args.output,
        args.table,
        at=args.at,
        database=database,
    )


def _validate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write a quality report or an error for each file in a landing folder, without loading any data."""
    require_landing_folder(spark, args.landing)
    return validate_landing(spark, args.landing, _start_run(args))


def _dispatch(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Route each file in a landing folder to a job based on the stored reports, and record the decision."""
    require_landing_folder(spark, args.landing)
    return dispatch_uploads(file_manifest(spark, args.landing), _start_run(args))


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Validate, route and load all files in a landing folder, and reconcile their row counts."""
    require_landing_folder(spark, args.landing)
    table = FactTable.create(spark, args.table, args.output, args.buckets)
    return ingest.ingest_files(
        file_manifest(spark, args.landing),
        args.landing,
        table,
        _start_run(args),
        args.gate,
    )


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally load the files added to or modified in a landing folder since the last poll."""
    require_landing_folder(spark, args.landing)
    table = FactTable.create(spark, args.table, args.output, args.buckets)
    events = watch_parquet(spark, args.events, EVENT_SCHEMA) if args.events else None
    while True:
        catch_up(args.landing, table, args.output, args.gate, events=events)
        if args.every is None:
            return
        time.sleep(args.every)


def _examine(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Report the issues in each file quarantined by a run, and how much of its data is valid."""
    run = Run.start(args.output, args.run_id)
    return check_diverted_files(
        read_raw(spark, run.folder(QUARANTINED), "parquet"), run
    )


def _upsert(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Upsert a landing folder's files into the fact table, replacing existing orders with their corrections."""
    merged = maintenance.upsert_facts(
        _read_landing_rows(spark, args), _open_fact_table(spark, args), _start_run(args)
    )
    return merged.groupBy("merge_action").count()


def _withdraw(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Roll back files loaded in error, leaving the fact table as if they had never been ingested."""
    files = spark.createDataFrame([(key,) for key in args.keys], "source_file string")
    return maintenance.withdraw_files(
        _open_fact_table(spark, args), files, _start_run(args)
    )


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the fact table's small loads into one."""
    _open_fact_table(spark, args).compact(_start_run(args).run_id)


def _rebuild(spark: SparkSession, args: argparse.Namespace) -> None:
    """Drop the fact table, recreate it clustered by customer, reload it and create its views."""
    maintenance.rebuild_warehouse(
        _read_landing_rows(spark, args), args.table, _start_run(args), args.buckets
    )


def _repair(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Deduplicate the fact table into a new table, keeping each order's first load, and report what was removed."""
    if spark.catalog.tableExists(args.into) and FactTable(spark, args.into).loads() - {
        _REPAIR
    }:
        raise ValueError(f"{args.into} already holds orders")
    target = FactTable.create(spark, args.into, args.output, args.buckets)
    repaired = maintenance.repair_fact_keys(spark.table(args.table), target, _REPAIR)
    return repaired.filter("removed_rows > 0").select(
        "order_id", "removed_rows", "removed_revenue"
    )


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one of the standard reports on the fact table."""
    fact = spark.table(args.table)
    return (
        _REPORTS[args.report](fact)
        if args.report in _REPORTS
        else _DATED_REPORTS[args.report](fact, args.as_of)
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run any job, report, audit or model on a folder of exported tables without modifying it."""
    return all_queries()[args.query](spark, args.data)


def _open_fact_table(spark: SparkSession, args: argparse.Namespace) -> FactTable:
    if not spark.catalog.tableExists(args.table):
        raise ValueError(f"there is no table {args.table}")
    return FactTable.create(spark, args.table, args.output)


def _read_landing_rows(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    require_landing_folder(spark, args.landing)
    return materialize(multi_format_scan(spark, args.landing).drop("format"), "raw")


def _start_run(args: argparse.Namespace) -> Run:
    return Run.start(args.output, args.run_id, args.at)


def _parse_timestamp(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. Each subcommand uses its handler's docstring as help text."""
    options = {
        "report": {"choices": [*_REPORTS, *_DATED_REPORTS]},
        "query": {
            "choices": all_queries(),
            "metavar": "QUERY",
            "help": "one of: %(choices)s",
        },
        "--data": {
            "required": True,
            "help": "folder with one Parquet table for each kind of record",
        },
        "--input": {
            "required": True,
            "help": "a CSV file with a header, or a folder of them",
        },
        "--landing": {
            "required": True,
            "help": "folder whose raw/ zone the feeds upload to",
        },
        "--output": {
            "required": True,
            "help": "root of the snapshots, reports, rejects and audit records",
        },
        "--table": {"required": True, "help": "name of the table"},
        "--into": {"required": True, "help": "name of the new table"},
        "--job-name": {
            "default": ETL_JOB,
            "help": "name that the row counts are logged under",
        },
        "--jdbc-url": {
            "help": f"database that holds the table; signs in with {' and '.join(_CREDENTIAL_ENV_VARS.values())}"
        },
        "run_id": {"help": "id of the run that quarantined the files"},
        "--run-id": {
            "help": "give the same id again to complete a run that died (default: a new one)"
        },
        "--at": {
            "type": _parse_timestamp,
            "help": "time of the run, in UTC unless it names a zone (default: now)",
        },
        "--as-of": {
            "type": date.fromisoformat,
            "help": "day that recency is counted to (default: today)",
        },
        "--no-gate": {
            "dest": "gate",
            "action": "store_false",
            "help": "also load the files that have issues",
        },
        "--every": {
            "type": float,
            "metavar": "SECONDS",
            "help": "keep looking, with this pause in between",
        },
        "--buckets": {
            "type": int,
            "help": "shares that a new table spreads customers over (default: one per core)",
        },
        "--events": {
            "help": "folder that receives the store's notifications as Parquet; spares listing the uploads"
        },
        "keys": {
            "nargs": "+",
            "metavar": "KEY",
            "help": "key of a file, such as raw/2025-03-01/web/a.csv",
        },
        "--save": {
            "metavar": "PATH",
            "help": "write the whole result to a new Parquet folder",
        },
        "--show": {
            "type": int,
            "default": 20,
            "metavar": "ROWS",
            "help": "rows to print if it is not saved",
        },
    }
    load_flags = ("--landing", "--output", "--table")
    run_flags = ("--run-id", "--at")
    result_flags = ("--save", "--show")
    commands: dict[str, tuple[Command, Sequence[str]]] = {
        "etl": (
            _etl,
            ["--job-name", "--input", "--output", "--table", "--jdbc-url", "--at"],
        ),
        "validate": (_validate, ["--landing", "--output", *run_flags, *result_flags]),
        "dispatch": (_dispatch, ["--landing", "--output", *run_flags, *result_flags]),
        "ingest": (
            _ingest,
            [*load_flags, *run_flags, "--buckets", "--no-gate", *result_flags],
        ),
        "watch": (
            _watch,
            [*load_flags, "--buckets", "--no-gate", "--events", "--every"],
        ),
        "examine": (_examine, ["run_id", "--output", *result_flags]),
        "upsert": (_upsert, [*load_flags, *run_flags, *result_flags]),
        "withdraw": (
            _withdraw,
            ["keys", "--output", "--table", *run_flags, *result_flags],
        ),
        "compact": (_compact, ["--output", "--table", *run_flags]),
        "rebuild": (_rebuild, [*load_flags, *run_flags, "--buckets"]),
        "repair": (
            _repair,
            ["--table", "--into", "--output", "--buckets", *result_flags],
        ),
        "report": (_report, ["report", "--table", "--as-of", *result_flags]),
        "query": (_query, ["query", "--data", *result_flags]),
    }
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    subparsers = parser.add_subparsers(dest="name", required=True)
    for name, (command, flags) in commands.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for flag in flags:
            subparser.add_argument(flag, **options[flag])
    return parser
