"""The four standard reports on the fact table.

Rows are not deduplicated, and `avg_order_value` is always the mean sales amount, not the mean revenue.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import days_before
from tillhouse.functions.measures import (
    HIGH_VALUE_THRESHOLD,
    MEDIUM_VALUE_THRESHOLD,
    mean,
    total,
    value_segment,
)


def product_ranking_order() -> list[Column]:
    """Return the product sort order: revenue descending, with ties broken by name and category."""
    return [
        F.desc_nulls_last("total_revenue"),
        F.asc_nulls_last("product_name"),
        F.asc_nulls_last("category"),
    ]


def top_products(fact: DataFrame, n: int = 10) -> DataFrame:
    """Return the top `n` products by revenue. IDs with the same name and category count as one product."""
    return (
        fact.groupBy("product_name", "category")
        .agg(
            F.count("*").alias("order_count"),
            total("revenue").alias("total_revenue"),
            mean("sales_amount").alias("avg_order_value"),
        )
        .orderBy(*product_ranking_order())
        .limit(n)
    )


def monthly_revenue_trend(fact: DataFrame) -> DataFrame:
    """Return revenue, distinct customers and order count by the stored `year` and `month`, newest first."""
    return (
        fact.groupBy("year", "month")
        .agg(
            total("revenue").alias("monthly_revenue"),
            F.count_distinct("customer_id").alias("unique_customers"),
            F.count("*").alias("total_orders"),
        )
        .orderBy(F.desc_nulls_last("year"), F.desc_nulls_last("month"))
    )


def customer_activity(fact: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return days since last order, order count and revenue per customer."""
    return fact.groupBy("customer_id").agg(
        days_before(F.max("order_date"), as_of).alias("recency_days"),
        F.count("*").alias("frequency"),
        total("revenue").alias("monetary_value"),
    )


def customer_rfm(
    fact: DataFrame,
    as_of: date | None = None,
    high: float = HIGH_VALUE_THRESHOLD,
    medium: float = MEDIUM_VALUE_THRESHOLD,
) -> DataFrame:
    """Return RFM metrics per customer, highest monetary value first. Segments use monetary value only."""
    return (
        customer_activity(fact, as_of)
        .withColumn(
            "customer_segment", value_segment(F.col("monetary_value"), high, medium)
        )
        .orderBy(F.desc_nulls_last("monetary_value"), "customer_id")
    )


def regional_performance(fact: DataFrame) -> DataFrame:
    """Return order count, revenue, average order value and distinct customers per region, highest revenue first."""
    return (
        fact.groupBy("region")
        .agg(
            F.count("*").alias("total_orders"),
            total("revenue").alias("total_revenue"),
            mean("sales_amount").alias("avg_order_value"),
            F.count_distinct("customer_id").alias("unique_customers"),
        )
        .orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_last("region"))
    )
