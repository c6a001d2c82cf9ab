"""Quality reports and audit records, stored as JSON Lines with one document per source file."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.keys import report_key
from tillhouse.runtime.folders import SUCCESS_MARKER_OPTIONS, exists, literal

_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
_VERSION_SCHEMA = "report_key string, written_at timestamp, version_id bigint, file_name string, body string"


def write_documents(
    documents: DataFrame, path: str, mode: str = "errorifexists"
) -> DataFrame:
    """Write the documents as JSON, including null fields, and read them back."""
    documents.write.options(
        **_TIMESTAMP_OPTIONS, **SUCCESS_MARKER_OPTIONS, ignoreNullFields=False
    ).json(path, mode)
    reader = documents.sparkSession.read.schema(documents.schema)
    return reader.options(**_TIMESTAMP_OPTIONS, mode="FAILFAST").json(literal(path))


def quality_report_sink(
    reports: DataFrame, path: str, mode: str = "errorifexists"
) -> DataFrame:
    """Write quality reports with added `report_key` and `written_at` columns, and read them back.

    The key is stored as a field and never used as a path: for a file outside the raw zone it can
    equal the file's own key, and a report must not overwrite the file that it describes.
    """
    keyed_df = reports.withColumns(
        {"report_key": report_key("file_name"), "written_at": F.lit(datetime.now(UTC))}
    )
    return write_documents(keyed_df, path, mode)


def import_reports(
    versions: DataFrame, path: str, mode: str = "errorifexists"
) -> DataFrame:
    """Import report versions from a legacy system, keeping each `body` unchanged even if it is malformed."""
    return write_documents(
        versions.select("version_id", "report_key", "written_at", "body"), path, mode
    )


def read_report_versions(spark: SparkSession, path: str) -> DataFrame:
    """Read every report written or imported under `path`, with the id of the run that wrote it as `report_run`.

    The result is empty if the directory does not exist. Corrupt lines are skipped.
    """
    lines_df = spark.read.option("recursiveFileLookup", True).text(
        [literal(path)] if exists(spark, path) else []
    )
    run_id = F.regexp_extract("_metadata.file_path", "/run=([^/]*)/[^/]*$", 1)
    return (
        lines_df.select(
            F.from_json("value", _VERSION_SCHEMA, _TIMESTAMP_OPTIONS).alias("line"),
            "value",
            run_id.alias("report_run"),
        )
        .select("line.*", "value", "report_run")
        .withColumn("body", F.coalesce("body", "value"))
        .filter("report_key IS NOT NULL")
        .drop("value")
    )
