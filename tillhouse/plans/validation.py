"""Validate files and write the results without loading any data."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.profiling import ERROR, quality_report
from tillhouse.plans.runs import ERRORS, REPORTS, Run
from tillhouse.runtime.folders import write_parquet
from tillhouse.runtime.parallel import run_concurrently
from tillhouse.runtime.workspace import scratch_folder
from tillhouse.schemas import ReadStatus
from tillhouse.sources.documents import quality_report_sink, write_documents
from tillhouse.sources.landing import file_manifest, scan_files

_READ_ERROR_MESSAGES = {
    ReadStatus.EMPTY: "the file is empty",
    ReadStatus.NOT_UTF8: "the file is not UTF-8",
    ReadStatus.NO_KEY: "the file has no order_id column",
    ReadStatus.UNREADABLE: "the file is damaged",
    ReadStatus.MISSING: "the file was removed before it could be read",
}


def validate_rows(
    raw_df: DataFrame, run: Run, manifest: DataFrame | None = None
) -> DataFrame:
    """Write a quality report for each file in `raw_df` or the manifest, and return the stored reports."""
    return run.store(
        quality_report(raw_df, run.at, manifest), REPORTS, quality_report_sink
    )


def validate_landing(spark: SparkSession, landing_dir: str, run: Run) -> DataFrame:
    """Write a quality report per landing file, or an error record if it cannot be validated, and return both."""
    with scratch_folder(spark, "landing") as scratch_dir:
        scan = scan_files(file_manifest(spark, landing_dir), landing_dir, scratch_dir)
        error_message = F.create_map(
            *(F.lit(text) for entry in _READ_ERROR_MESSAGES.items() for text in entry)
        )[F.col("read_status")]
        files_df = write_parquet(scan.files, f"{scratch_dir}/files")
        reports_df = quality_report(scan.rows, run.at, files_df).filter(
            error_message.isNull()
        )
        errors_df = files_df.filter(error_message.isNotNull()).select(
            F.lit(run.at).alias("processed_at"),
            F.col("source_file").alias("file_name"),
            F.lit(ERROR).alias("validation_status"),
            "read_status",
            "skipped_lines",
            error_message.alias("error_message"),
        )
        stored_reports_df, stored_errors_df = run_concurrently(
            spark,
            partial(run.store, reports_df, REPORTS, quality_report_sink),
            partial(run.store, errors_df, ERRORS, write_documents),
        )
    return stored_reports_df.unionByName(
        stored_errors_df, allowMissingColumns=True
    ).selectExpr(
        "file_name AS source_file",
        "read_status",
        "skipped_lines",
        "validation_status",
        "stats.total_rows",
        "stats.duplicate_orders",
        "stats.invalid_amounts",
        "array_join(issues, '; ') AS issues",
        "error_message",
    )
