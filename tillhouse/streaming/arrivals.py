"""Streaming jobs that process file-arrival notifications."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillhouse.functions.dates import SECONDS_PER_HOUR
from tillhouse.operators.notifications import announced_uploads, load_requests
from tillhouse.runtime.folders import count_finished, read_recursive, write_parquet
from tillhouse.sources.summary_table import SummaryTable
from tillhouse.streaming.batches import for_each_batch
from tillhouse.streaming.state import deduplicate_stream

_REQUEST_SCHEMA = """
    event_id bigint, record_index int, event_time timestamp, object_key string, size_bytes bigint,
    input_path string, output_path string, job_name string, target_table string
"""
_LAUNCH_SCHEMA = """
    event_id bigint, object_key string, event_time timestamp, run_id string, delay_seconds double, missed boolean
"""


def stream_load_requests(
    events: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Append one load request per upload event, deduplicating redeliveries however late they arrive."""

    def write_batch(uploads: DataFrame, batch_id: int) -> None:
        write_parquet(
            load_requests(uploads), f"{root}/load_requests/{batch_id}", "overwrite"
        )

    return for_each_batch(
        deduplicate_stream(announced_uploads(events)),
        write_batch,
        f"{root}/checkpoint",
        every,
    )


def read_load_requests(spark: SparkSession, root: str) -> DataFrame:
    """Read the load requests from all fully written micro-batches."""
    path = f"{root}/load_requests"
    finished_count = count_finished(spark, lambda batch_id: f"{path}/{batch_id}")
    file_batch_id = F.regexp_extract("_metadata.file_path", r"/(\d+)/[^/]*$", 1).cast(
        "bigint"
    )
    return read_recursive(spark, _REQUEST_SCHEMA, path).filter(
        file_batch_id < finished_count
    )


def stream_launch_delay(
    events: DataFrame,
    runs: DataFrame,
    root: str,
    patience: int = SECONDS_PER_HOUR,
    every: str | None = None,
) -> StreamingQuery:
    """Match each upload event to the first run that starts on its file within `patience` seconds.

    An upload is marked as missed until its run arrives, and either may arrive first. A stream-stream
    join would pair every event for a key with every run, and could not report unmatched events.
    Instead, both streams are stored in time slots of `patience` seconds, with each run also added
    to the preceding slot. A micro-batch recomputes only the (key, slot) pairs that it affects.
    """
    slot = F.floor(F.unix_seconds("at") / patience)
    uploads = announced_uploads(events).selectExpr(
        "object_key", "event_time AS at", "event_id"
    )
    run_starts = (
        runs.filter("attempt = 0 AND input_file IS NOT NULL")
        .selectExpr("input_file AS object_key", "started_at AS at", "run_id")
        .withColumn("slot", F.explode(F.array(slot - 1, slot)))
    )
    timeline = uploads.withColumn("slot", slot).unionByName(
        run_starts, allowMissingColumns=True
    )
    timeline_table = SummaryTable(
        events.sparkSession, f"{root}/sightings", timeline.columns, timeline.schema
    )

    def upsert_launch_delays(batch_df: DataFrame, batch_id: int) -> None:
        timeline_table.upsert(batch_df.distinct(), batch_id)
        changed_keys = timeline_table.changes(batch_id).select("object_key", "slot")
        # Filter on the slot range so that predicate pushdown can skip Parquet files outside it.
        slot_range = changed_keys.select(F.min("slot"), F.max("slot")).first()
        affected_rows = (
            timeline_table.read()
            .filter(F.col("slot").between(*slot_range))
            .join(changed_keys.distinct(), changed_keys.columns, "semi")
        )
        _launch_summary(events.sparkSession, root).upsert(
            _join_events_to_runs(affected_rows, patience), batch_id
        )

    return for_each_batch(timeline, upsert_launch_delays, f"{root}/checkpoint", every)


def read_launch_delays(spark: SparkSession, root: str) -> DataFrame:
    """Read each upload event with its matched run and launch delay, if known."""
    return _launch_summary(spark, root).read().drop("last_batch")


def _join_events_to_runs(timeline: DataFrame, patience: int) -> DataFrame:
    """Match events to runs with a forward as-of join within each key and slot."""
    lookahead_window = Window.partitionBy("object_key", "slot").orderBy(F.desc("at"))
    run_start = F.when(F.col("run_id").isNotNull(), F.struct("at", "run_id"))
    delay = (F.unix_micros("run.at") - F.unix_micros("at")) / 1_000_000
    return (
        timeline.withColumn("run", F.min(run_start).over(lookahead_window))
        .filter("event_id IS NOT NULL")
        .withColumn("run", F.when(delay <= patience, F.col("run")))
        .select(
            "event_id",
            "object_key",
            F.col("at").alias("event_time"),
            "run.run_id",
            delay.alias("delay_seconds"),
            F.col("run").isNull().alias("missed"),
        )
    )


def _launch_summary(spark: SparkSession, root: str) -> SummaryTable:
    return SummaryTable(
        spark,
        f"{root}/launches",
        ["event_id", "object_key"],
        StructType.fromDDL(_LAUNCH_SCHEMA),
    )
