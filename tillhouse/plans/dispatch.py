"""Route each file to a job based on its stored quality report."""

from pyspark.sql import DataFrame

from tillhouse.functions.keys import mebibytes
from tillhouse.operators.notifications import announced_keys
from tillhouse.operators.routing import attach_quality_status, route_by_quality
from tillhouse.operators.tracking import load_audit
from tillhouse.plans.runs import REPORTS, Run
from tillhouse.sources.documents import read_report_versions


def dispatch_files(
    events_df: DataFrame, report_versions_df: DataFrame, listing_df: DataFrame, run: Run
) -> DataFrame:
    """Route the files in the event notifications, write their audit records and metrics, and return the records."""
    files_df = with_file_sizes(announced_keys(events_df), listing_df)
    routed_df = route_by_quality(attach_quality_status(files_df, report_versions_df))
    return run.track(load_audit(routed_df, run.run_id, run.at, "event_id"))


def dispatch_uploads(manifest_df: DataFrame, run: Run) -> DataFrame:
    """Route each file using only the reports under the run's root, then write and return its audit record.

    The record's `report_run` identifies the run whose report determined the route, if any.
    """
    report_versions_df = read_report_versions(
        manifest_df.sparkSession, f"{run.root}/{REPORTS}"
    )
    routed_df = route_by_quality(attach_quality_status(manifest_df, report_versions_df))
    return run.track(load_audit(routed_df, run.run_id, run.at, "report_run"))


def with_file_sizes(keys_df: DataFrame, listing_df: DataFrame) -> DataFrame:
    """Add `file_size_mb` from the object store listing and rename `object_key` to `source_file`."""
    sizes_df = listing_df.select(
        "object_key", mebibytes("size_bytes").alias("file_size_mb")
    )
    return keys_df.join(sizes_df, "object_key", "left").withColumnRenamed(
        "object_key", "source_file"
    )
