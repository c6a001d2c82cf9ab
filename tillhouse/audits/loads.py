"""Audits of ingestion metadata: validation reports, notifications, dispatches and job runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import SECONDS_PER_DAY, utc_date
from tillhouse.functions.keys import feed, is_sales_upload, report_key
from tillhouse.functions.measures import zero_if_null
from tillhouse.operators.notifications import announced_keys
from tillhouse.operators.ordering import with_lookback_columns, running_sums
from tillhouse.operators.routing import latest_reports

_MICROS_PER_SECOND = 1_000_000


def report_coverage_audit(listing: DataFrame, report_versions: DataFrame) -> DataFrame:
    """Check that each uploaded file has a readable, up-to-date report, and flag orphaned reports."""
    files = listing.filter(is_sales_upload("object_key")).withColumn(
        "report_key", report_key("object_key")
    )
    coverage = (
        F.when(F.col("object_key").isNull(), "orphan")
        .when(F.col("versions").isNull(), "missing")
        .when(~F.col("readable"), "unreadable")
        .when(F.col("written_at") < F.col("modified_at"), "stale")
        .otherwise("current")
    )
    return files.join(latest_reports(report_versions), "report_key", "full").select(
        "report_key",
        "object_key",
        zero_if_null("versions").alias("versions"),
        "written_at",
        coverage.alias("coverage"),
    )


def load_reconciliation(
    listing: DataFrame, events: DataFrame, runs: DataFrame
) -> DataFrame:
    """Reconcile uploads with notifications and job runs to determine each file's load outcome."""
    event_counts = (
        announced_keys(events)
        .groupBy("object_key")
        .agg(F.count("*").alias("event_count"))
    )
    run_stats = runs.groupBy(F.col("input_file").alias("object_key")).agg(
        F.count("*").alias("run_count"),
        F.count_if(F.col("run_state") == "SUCCEEDED").alias("succeeded_runs"),
        F.max("started_at").alias("last_started_at"),
        F.bool_or(F.col("run_state") == "RUNNING").alias("running"),
    )
    outcome = (
        F.when(F.col("succeeded_runs") > 1, "loaded_repeatedly")
        .when(F.col("succeeded_runs") == 1, "loaded")
        .when(F.col("running"), "running")
        .when(F.col("run_count") > 0, "failed")
        .when(F.col("event_count") > 0, "never_started")
        .otherwise("never_announced")
    )
    return (
        listing.filter(is_sales_upload("object_key"))
        .select("object_key", "size_bytes")
        .join(event_counts, "object_key", "left")
        .join(run_stats, "object_key", "left")
        .fillna(0, ["event_count", "run_count", "succeeded_runs"])
        .withColumn("outcome", outcome)
        .drop("running")
    )


def load_volume_anomalies(
    audit_log: DataFrame, lookback: int = 20, min_history: int = 5, factor: int = 3
) -> DataFrame:
    """Find dispatches whose row count is more than `factor` times above or below their feed's trailing median."""
    columns = ["run_id", "feed", "input_file", "triggered_at", "total_rows"]
    dispatches = with_lookback_columns(
        audit_log.filter("total_rows > 0")
        .withColumn("feed", feed("input_file"))
        .select(*columns),
        by=["feed"],
        order=["triggered_at", "run_id"],
        reach=lookback,
        columns=lambda window: {
            "recent": F.sort_array(
                F.collect_list("total_rows").over(window.rowsBetween(-lookback, -1))
            )
        },
    )
    median = F.expr(
        "get(recent, int((size(recent) - 1) / 2)) / 2 + get(recent, int(size(recent) / 2)) / 2"
    )
    row_count = F.col("total_rows").cast("double")
    baseline = F.col("usual_rows")
    return (
        dispatches.filter(F.size("recent") >= min_history)
        .select(*columns, median.alias("usual_rows"))
        .withColumn(
            "anomaly",
            F.when(row_count > baseline * factor, "spike").when(
                baseline > row_count * factor, "drop"
            ),
        )
        .filter("anomaly IS NOT NULL")
    )


def recent_job_runs(runs: DataFrame, n: int = 10) -> DataFrame:
    """Return the `n` most recently started load runs with their full error messages."""
    return (
        runs.orderBy(F.desc("started_at"), "run_id")
        .limit(n)
        .select(
            "run_id",
            "input_file",
            "run_state",
            "started_at",
            "execution_seconds",
            "error_message",
        )
    )


def job_failure_causes(runs: DataFrame) -> DataFrame:
    """Summarize unsuccessful runs by state and cause, with wasted time and files that no later run loaded."""
    latest_start = F.max("started_at")
    last_successes = (
        runs.filter("run_state = 'SUCCEEDED'")
        .groupBy("input_file")
        .agg(latest_start.alias("last_success"))
    )
    is_unresolved = F.col("input_file").isNotNull() & F.expr(
        "(last_success > last_seen) IS NOT TRUE"
    )
    return (
        runs.filter("run_state NOT IN ('SUCCEEDED', 'RUNNING')")
        .groupBy("run_state", _failure_cause(), "input_file")
        .agg(
            F.count("*").alias("runs"),
            F.sum("execution_seconds").alias("seconds"),
            latest_start.alias("last_seen"),
        )
        .join(last_successes, "input_file", "left")
        .groupBy("run_state", "cause")
        .agg(
            F.sum("runs").alias("runs"),
            F.count("input_file").alias("files"),
            F.count_if(is_unresolved).alias("unresolved_files"),
            zero_if_null(F.sum("seconds")).alias("wasted_seconds"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def job_run_concurrency(runs: DataFrame, workers_per_run: int = 2) -> DataFrame:
    """Return active runs, peak concurrency, first peak timestamp, busy time and worker time per UTC day.

    A run is active over the half-open interval [start, end) and counts toward every day it overlaps.
    A sweep line computes a running sum of start and end events in one-minute blocks, which spreads
    a busy day across tasks and avoids a self-join.
    """
    start_micros = F.unix_micros("started_at")
    micros_per_day = SECONDS_PER_DAY * _MICROS_PER_SECOND
    end_micros = (
        start_micros + F.col("execution_seconds").cast("bigint") * _MICROS_PER_SECOND
    )
    day_start = F.unix_date("run_date") * F.lit(micros_per_day)
    endpoints = F.array(
        F.greatest(start_micros - day_start, F.lit(0)),
        F.least(end_micros - day_start, F.lit(micros_per_day)),
    )
    concurrency_deltas = (
        runs.filter("execution_seconds > 0")
        .withColumn(
            "run_date",
            F.explode(
                F.sequence(
                    utc_date("started_at"), utc_date(F.timestamp_micros(end_micros - 1))
                )
            ),
        )
        .select("run_date", F.posexplode(endpoints).alias("is_end", "at"))
        .groupBy("run_date", "at")
        .agg(
            F.expr("sum(1 - is_end) AS starts"), F.expr("sum(1 - 2 * is_end) AS change")
        )
        .withColumn("block", F.expr(f"at div {60 * _MICROS_PER_SECOND}"))
    )
    offset = F.col("at")
    delta = F.col("change")
    concurrency = F.col("running_active")
    # Sum the busy intervals by adding each end offset and subtracting each start offset.
    busy_micros = F.sum(
        F.when(concurrency == 0, offset).when(concurrency == delta, -offset)
    )
    total_run_micros = F.sum(-delta * offset.cast("decimal(11,0)")).cast("double")
    return (
        running_sums(concurrency_deltas, ["run_date"], ["at"], {"active": delta})
        .groupBy("run_date")
        .agg(
            F.sum("starts").alias("active_runs"),
            F.max(concurrency).alias("peak_runs"),
            F.timestamp_micros(
                day_start + F.max_by(offset, F.struct(concurrency, -offset))
            ).alias("peak_at"),
            (busy_micros / _MICROS_PER_SECOND).alias("busy_seconds"),
            (total_run_micros * workers_per_run / _MICROS_PER_SECOND).alias(
                "worker_seconds"
            ),
        )
    )


def _failure_cause() -> Column:
    return F.substring_index("error_message", "\n", 1).alias("cause")
