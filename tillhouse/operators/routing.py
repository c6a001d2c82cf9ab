"""Quality gate that routes each whole file to ETL or quarantine based on its stored report."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.keys import report_key
from tillhouse.functions.measures import zero_if_null
from tillhouse.functions.parsing import is_json_object, parse_json_object
from tillhouse.operators.lookups import Lookup
from tillhouse.operators.profiling import PASSED, UNKNOWN
from tillhouse.schemas import REPORT_SCHEMA

ETL = "etl"
QUARANTINE = "quarantine"

_MISSING_REPORT_DEFAULTS = {"validation_status": UNKNOWN, "total_rows": 0}
_VERSION_ORDER = ("written_at", "version_id", "file_name", "body", "report_run")
_VERDICT_SCHEMA = "validation_status string, stats struct<total_rows: bigint>"


def latest_reports(versions_df: DataFrame) -> DataFrame:
    """Return the latest version for each report key, with a `readable` flag and the version count.

    `versions_df` holds legacy reports (which have a `version_id`), the output of
    `quality_report_sink`, or both, as returned by `read_report_versions`. Legacy reports rank as older
    regardless of timestamp. If files in one run share a key, the file name that sorts last wins.
    A corrupt report never falls back to an older version, which described a different upload.
    """
    default_cols = {
        "body": F.to_json(F.struct("*")),
        "version_id": F.lit(None).cast("bigint"),
    }
    for name in default_cols.keys() - versions_df.columns:
        versions_df = versions_df.withColumn(name, default_cols[name])
    order_cols = [name for name in _VERSION_ORDER if name in versions_df.columns]
    return (
        versions_df.groupBy("report_key")
        .agg(
            F.max(F.struct(F.isnull("version_id"), *order_cols)).alias("latest"),
            F.count("*").alias("versions"),
        )
        .select("report_key", "versions", *(f"latest.{name}" for name in order_cols))
        .withColumn("readable", is_json_object("body"))
    )


def quality_report_scan(versions_df: DataFrame) -> DataFrame:
    """Flatten the latest report for each key. Fields of an unreadable report are null or defaulted."""
    return (
        latest_reports(versions_df)
        .withColumn("report", parse_json_object("body", REPORT_SCHEMA))
        .select(
            "report_key",
            "version_id",
            "versions",
            "readable",
            "report.file_name",
            "report.validation_status",
            "report.stats.total_rows",
            "report.stats.duplicate_orders",
            "report.stats.invalid_amounts",
            F.col("report.stats.date_range.min").alias("min_order_date"),
            F.col("report.stats.date_range.max").alias("max_order_date"),
            F.array_join("report.issues", "; ").alias("issues"),
            F.aggregate(
                F.map_values("report.stats.null_values"),
                F.lit(0).cast("bigint"),
                lambda acc, count: F.try_add(acc, zero_if_null(count)),
            ).alias("null_cells"),
        )
        .fillna(_MISSING_REPORT_DEFAULTS)
    )


def attach_quality_status(
    df: DataFrame, versions_df: DataFrame, file_col: str = "source_file"
) -> DataFrame:
    """Add `validation_status`, `total_rows` and, if present, `report_run` from each file's latest report.

    Missing or corrupt reports default to `UNKNOWN` and 0. Reports are pruned to these columns
    before the join.
    """
    lineage_cols = [name for name in versions_df.columns if name == "report_run"]
    status_df = (
        latest_reports(versions_df)
        .select(
            "report_key",
            *lineage_cols,
            parse_json_object("body", _VERDICT_SCHEMA).alias("report"),
        )
        .select(
            "report_key",
            *lineage_cols,
            "report.validation_status",
            "report.stats.total_rows",
        )
    )
    joined_df = Lookup.store(status_df).join(
        df.withColumn("report_key", report_key(file_col)), "report_key", "left"
    )
    return joined_df.drop("report_key").fillna(_MISSING_REPORT_DEFAULTS)


def route_by_quality(
    df: DataFrame, accept: Sequence[str] = (PASSED, UNKNOWN)
) -> DataFrame:
    """Add the `route` column. By default the gate fails open: unvalidated files are loaded."""
    return df.withColumn(
        "route",
        F.when(F.col("validation_status").isin(*accept), ETL).otherwise(QUARANTINE),
    )
