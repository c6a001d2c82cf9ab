"""Cross-file feed checks for issues that per-file validation cannot detect."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import utc_date
from tillhouse.functions.keys import feed
from tillhouse.functions.measures import zero_if_null, safe_divide, total
from tillhouse.functions.parsing import parse_date
from tillhouse.operators.cleaning import drop_null_keys
from tillhouse.operators.constraints import loadable_orders
from tillhouse.operators.graphs import connected_components
from tillhouse.operators.lookups import Lookup
from tillhouse.operators.ordering import first_per_key
from tillhouse.operators.primary_key import new_keys_only
from tillhouse.operators.profiling import (
    WARNING,
    count_invalid_amounts,
    profile_duplicates,
    profile_files,
    quality_verdict,
)
from tillhouse.runtime.parallel import run_concurrently
from tillhouse.runtime.workspace import materialize
from tillhouse.schemas import SALES_COLUMNS


def feed_quality_trend(
    raw: DataFrame, listing: DataFrame, late_after_days: int = 7
) -> DataFrame:
    """Count files that fail validation and late-arriving orders, by feed and upload month."""
    uploads = listing.select(
        F.col("object_key").alias("source_file"),
        utc_date("modified_at").alias("upload_day"),
    )
    row_count = F.col("rows")
    file_stats = (
        raw.groupBy("source_file", parse_date("order_date").alias("day"))
        .agg(F.count("*").alias("rows"), count_invalid_amounts())
        .join(uploads, "source_file", "left")
        .groupBy("source_file", "upload_day")
        .agg(
            F.sum(row_count).alias("total_rows"),
            F.sum("invalid_amounts").alias("invalid_amounts"),
            F.sum(F.when(F.col("day").isNull(), row_count)).alias("undated_rows"),
            F.sum(
                F.when(F.datediff("upload_day", "day") > late_after_days, row_count)
            ).alias("late_rows"),
        )
        .join(profile_duplicates(raw), "source_file")
    )
    has_warning = F.col("validation_status") == WARNING
    count_cols = (
        "total_rows",
        "duplicate_orders",
        "invalid_amounts",
        "undated_rows",
        "late_rows",
    )
    return (
        quality_verdict(file_stats)
        .groupBy(
            feed("source_file").alias("feed"),
            F.trunc("upload_day", "month").alias("upload_month"),
        )
        .agg(
            F.count("*").alias("files"),
            F.count_if(has_warning).alias("warning_files"),
            safe_divide(F.count_if(~has_warning), F.count("*")).alias("pass_rate"),
            *(zero_if_null(F.sum(name)).alias(name) for name in count_cols),
        )
    )


def quarantine_impact(raw: DataFrame, fact: DataFrame) -> DataFrame:
    """Summarize the valid orders and revenue withheld in each quarantined file.

    An order is withheld if it is in neither an accepted file nor the fact table. An order in several
    quarantined files is attributed to the first by file name.
    """
    failed_files = quality_verdict(profile_files(raw)).filter(
        F.col("validation_status") == WARNING
    )
    quarantined_files, valid_orders = run_concurrently(
        raw.sparkSession,
        lambda: Lookup.store(
            failed_files.select(
                "source_file", "total_rows", F.lit(True).alias("diverted")
            )
        ),
        lambda: materialize(
            loadable_orders(raw).select("source_file", "order_id", "revenue"), "offers"
        ),
    )
    accepted_first = [F.asc_nulls_first("diverted"), "source_file"]
    deduped_orders = first_per_key(
        quarantined_files.join(valid_orders, "source_file", "left"),
        ["order_id"],
        accepted_first,
    )
    withheld_totals = (
        new_keys_only(deduped_orders.filter("diverted"), fact)
        .groupBy("source_file")
        .agg(
            F.count("*").alias("withheld_orders"),
            total("revenue").alias("withheld_revenue"),
        )
    )
    valid_counts = valid_orders.groupBy("source_file").agg(
        F.count("*").alias("loadable_orders")
    )
    metric_cols = ("loadable_orders", "withheld_orders", "withheld_revenue")
    return (
        quarantined_files.table.join(valid_counts, "source_file", "left")
        .join(withheld_totals, "source_file", "left")
        .select(
            "source_file",
            "total_rows",
            *(zero_if_null(name).alias(name) for name in metric_cols),
        )
    )


def cross_file_duplicates(raw: DataFrame) -> DataFrame:
    """Find orders that appear in multiple files and flag those with conflicting values."""
    duplicate_rows = _find_duplicate_order_rows(raw)
    variant_counts = (
        duplicate_rows.select(*SALES_COLUMNS)
        .distinct()
        .groupBy("order_id")
        .agg(F.count("*").alias("variants"))
    )
    multi_file_orders = _find_multi_file_orders(duplicate_rows)
    return multi_file_orders.join(variant_counts, "order_id").withColumn(
        "conflicting", F.col("variants") > 1
    )


def overlapping_file_groups(raw: DataFrame) -> DataFrame:
    """Group files that share orders, directly or transitively, and must be reloaded together.

    Each file is linked to the order's first file rather than to every other file containing the
    order, so a placeholder ID used by many files adds only one edge per file.
    """
    order_files = drop_null_keys(raw).select("order_id", "source_file")
    first_files = Lookup.store(
        _find_multi_file_orders(order_files).select("order_id", "first_file")
    )
    shared_orders = first_files.join(order_files, "order_id").distinct()
    edges = materialize(
        shared_orders.groupBy("source_file", "first_file").count(), "shared_orders"
    )
    components = connected_components(
        edges.selectExpr("source_file AS node", "first_file AS root").filter(
            "node != root"
        )
    )
    member_counts = components.groupBy(F.col("root").alias("group_file")).agg(
        F.count("*").alias("others")
    )
    return (
        raw.select("source_file")
        .distinct()
        .join(
            edges.groupBy("source_file").agg(F.sum("count").alias("shared")),
            "source_file",
            "left",
        )
        .join(
            components.withColumnRenamed("node", "source_file"), "source_file", "left"
        )
        .withColumn("group_file", F.coalesce("root", "source_file"))
        .join(member_counts, "group_file", "left")
        .select(
            "source_file",
            "group_file",
            (zero_if_null("others") + 1).alias("group_size"),
            zero_if_null("shared").alias("shared_orders"),
        )
    )


def _find_duplicate_order_rows(raw: DataFrame) -> DataFrame:
    """Return all rows with a duplicate order ID. Duplicates are rare, and finding them shuffles only the IDs."""
    keyed_rows = drop_null_keys(raw)
    duplicate_ids = (
        keyed_rows.groupBy("order_id").count().filter("count > 1").select("order_id")
    )
    return Lookup.store(duplicate_ids).join(keyed_rows, "order_id", "semi")


def _find_multi_file_orders(df: DataFrame) -> DataFrame:
    return (
        df.groupBy("order_id")
        .agg(
            F.count_distinct("source_file").alias("file_count"),
            F.count("*").alias("row_count"),
            F.min("source_file").alias("first_file"),
            F.max("source_file").alias("last_file"),
        )
        .filter("first_file < last_file")
    )
