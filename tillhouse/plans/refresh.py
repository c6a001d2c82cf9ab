"""Incrementally refresh the materialized monthly revenue and customer analytics views."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.analytics.views import monthly_revenue_view
from tillhouse.functions.dates import days_before
from tillhouse.functions.measures import safe_divide, total
from tillhouse.operators.lookups import Lookup
from tillhouse.runtime.workspace import scratch_folder
from tillhouse.sources.summary_table import SummaryTable

_MONTHLY_KEYS = ("year", "month", "category")
_MONTHLY_SCHEMA = """
    year int, month int, category string, total_revenue decimal(22,2), order_count bigint,
    unique_customers bigint, avg_order_value double, first_batch bigint
"""
_CUSTOMER_SCHEMA = """
    customer_id string, total_orders bigint, lifetime_value decimal(22,2), amount_sum decimal(22,2),
    amount_count bigint, last_order_date date
"""


def monthly_summary(spark: SparkSession, path: str) -> SummaryTable:
    """Return the monthly revenue summary table. `first_batch` is the batch that first inserted a group."""
    return SummaryTable(spark, path, _MONTHLY_KEYS, StructType.fromDDL(_MONTHLY_SCHEMA))


def refresh_monthly_revenue(
    summary: SummaryTable, fact_df: DataFrame, new_rows: DataFrame | None, batch: int
) -> None:
    """Recompute and upsert the groups affected by `new_rows`, or all groups if it is None.

    Exact distinct counts are not additive, so affected groups are recomputed from `fact_df`, which
    must already contain the new rows. Other groups are neither aggregated nor written.
    """
    # Wrap the join keys in a struct for a null-safe join.
    group_key = F.struct(*_MONTHLY_KEYS).alias("group")
    with scratch_folder(fact_df.sparkSession, "touched_groups") as scratch_dir:
        if new_rows is not None:
            affected_groups = Lookup.store(
                new_rows.select(group_key).distinct(), scratch_dir
            )
            fact_df = affected_groups.join(
                fact_df.select("*", group_key), "group", "semi"
            )
        first_batch_df = summary.read().select(group_key, "first_batch")
        revenue_df = (
            monthly_revenue_view(fact_df)
            .select("*", group_key)
            .join(first_batch_df, "group", "left")
        )
        summary.upsert(revenue_df.fillna({"first_batch": batch}), batch)


def customer_summary(spark: SparkSession, path: str) -> SummaryTable:
    """Return the customer summary table. Averages are stored as a sum and count to allow incremental updates."""
    return SummaryTable(
        spark, path, ["customer_id"], StructType.fromDDL(_CUSTOMER_SCHEMA)
    )


def merge_customer_load(summary: SummaryTable, load_df: DataFrame, batch: int) -> None:
    """Merge one load's fact rows into the customer totals without rescanning earlier orders."""
    orders_df = load_df.selectExpr(
        "customer_id",
        "1L AS total_orders",
        "revenue AS lifetime_value",
        "sales_amount AS amount_sum",
        "bigint(sales_amount IS NOT NULL) AS amount_count",
        "order_date AS last_order_date",
    )
    totals_df = (
        summary.read(matching=load_df)
        .drop("last_batch")
        .unionByName(orders_df)
        .groupBy("customer_id")
        .agg(
            F.sum("total_orders").alias("total_orders"),
            total("lifetime_value").alias("lifetime_value"),
            total("amount_sum").alias("amount_sum"),
            F.sum("amount_count").alias("amount_count"),
            F.max("last_order_date").alias("last_order_date"),
        )
    )
    summary.upsert(totals_df, batch)


def stored_customer_analytics(
    summary: SummaryTable, as_of: date | None = None
) -> DataFrame:
    """Build the customer analytics view from the stored totals, including each customer's `last_load`."""
    return summary.read().select(
        "customer_id",
        "total_orders",
        "lifetime_value",
        safe_divide("amount_sum", "amount_count").alias("avg_order_value"),
        "last_order_date",
        days_before("last_order_date", as_of).alias("days_since_last_order"),
        F.col("last_batch").cast("int").alias("last_load"),
    )
