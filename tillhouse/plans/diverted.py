"""Data quality job: diagnose each quarantined file and identify its recoverable orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import zero_if_null, total
from tillhouse.operators.cleaning import clean_each_file, filter_usable_rows
from tillhouse.operators.constraints import check_constraints, conform_to_fact
from tillhouse.operators.lookups import Lookup
from tillhouse.operators.profiling import WARNING, profile_files, quality_verdict
from tillhouse.plans.runs import EXAMINED, FINDINGS, Run
from tillhouse.runtime.folders import write_parquet
from tillhouse.runtime.parallel import run_concurrently
from tillhouse.runtime.workspace import scratch_folder
from tillhouse.schemas import SALES_COLUMNS


def check_diverted_files(raw_df: DataFrame, run: Run) -> DataFrame:
    """Classify every row of the files that fail validation and return one finding per file.

    Each row falls into the first matching category: missing id, unusable amount, exact duplicate,
    conflicting version of an order, rejected order or valid order. `advice` is `release` if dropping
    exact duplicates leaves only valid orders, `resend` if no order is valid, and `correct` otherwise.
    The cleaned orders are written in the fact schema with their `violations` to support
    remediation. Nothing is loaded into the fact table.
    """
    spark = raw_df.sparkSession
    with scratch_folder(spark, "diverted") as scratch_dir:
        warnings_df = quality_verdict(profile_files(raw_df)).filter(
            F.col("validation_status") == WARNING
        )
        files_df = warnings_df.select(
            "source_file", "issues", "total_rows", "null_order_id"
        )
        quarantined_files = Lookup.store(files_df, f"{scratch_dir}/files")
        quarantined_df = quarantined_files.join(raw_df, "source_file", "semi")
        orders_df, version_counts_df = run_concurrently(
            spark,
            lambda: run.store(
                check_constraints(
                    conform_to_fact(clean_each_file(quarantined_df, run.at))
                ),
                EXAMINED,
            ),
            lambda: write_parquet(
                _count_row_versions(filter_usable_rows(quarantined_df)),
                f"{scratch_dir}/repeats",
            ),
        )
        return run.store(
            _build_findings(quarantined_files.table, version_counts_df, orders_df),
            FINDINGS,
        )


def _count_row_versions(usable_df: DataFrame) -> DataFrame:
    """Count total and distinct usable rows per file, shuffling row hashes instead of full rows."""
    row_hash = F.unhex(F.sha2(F.to_json(F.array(*SALES_COLUMNS)), 256))
    return usable_df.groupBy("source_file").agg(
        F.count("*").alias("usable"), F.count_distinct(row_hash).alias("versions")
    )


def _build_findings(
    files_df: DataFrame, version_counts_df: DataFrame, orders_df: DataFrame
) -> DataFrame:
    is_valid = F.size("violations") == 0
    order_stats_df = orders_df.groupBy("source_file").agg(
        F.count_if(~is_valid).alias("rejected_orders"),
        F.count_if(is_valid).alias("sound_orders"),
        total(F.when(is_valid, F.col("revenue"))).alias("revenue"),
    )
    advice = (
        F.when(F.expr("sound_orders + exact_copies = total_rows"), "release")
        .when(F.col("sound_orders") == 0, "resend")
        .otherwise("correct")
    )
    return (
        files_df.join(version_counts_df, "source_file", "left")
        .join(order_stats_df, "source_file", "left")
        .fillna(0, ["usable", "versions", "rejected_orders", "sound_orders"])
        .select(
            "source_file",
            F.array_join("issues", "; ").alias("issues"),
            "total_rows",
            F.col("null_order_id").alias("missing_ids"),
            F.expr("total_rows - null_order_id - usable").alias("unusable_amounts"),
            F.expr("usable - versions").alias("exact_copies"),
            F.expr("versions - rejected_orders - sound_orders").alias(
                "conflicting_versions"
            ),
            "rejected_orders",
            "sound_orders",
            zero_if_null("revenue").alias("sound_revenue"),
        )
        .withColumn("advice", advice)
    )
