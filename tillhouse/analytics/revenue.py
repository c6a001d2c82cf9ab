"""Revenue rollups, growth metrics and restatements."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_index, period_start, utc_date
from tillhouse.functions.measures import (
    MONEY_TOTAL_TYPE,
    zero_if_null,
    safe_divide,
    total,
    sum_or_zero,
)

_TIME_LEVELS = ("all", "year", "quarter", "month")


def revenue_rollup(fact: DataFrame) -> DataFrame:
    """Roll up orders, revenue and exact distinct customers at every level of time, category and region.

    Sixteen grouping sets with a distinct count would shuffle every row sixteen times. Instead, each
    customer is counted only in their first active month of a period, which makes the distinct count
    additive over time. The window runs over monthly aggregates per customer, not individual orders.
    """
    customer_months = fact.groupBy(
        "customer_id",
        "category",
        "region",
        F.trunc("order_date", "month").alias("month"),
    ).agg(F.count("*").alias("orders"), total("revenue").alias("revenue"))
    group_cols = ["by_category", "category", "by_region", "region"]
    expanded = (
        customer_months.repartition("customer_id")
        .withColumn("by_category", F.explode(F.lit([True, False])))
        .withColumn("by_region", F.explode(F.lit([True, False])))
        .withColumns(
            {
                name: F.when(F.col(f"by_{name}"), F.col(name))
                for name in ("category", "region")
            }
        )
        .withColumn(
            "seen_before",
            F.lag("month").over(
                Window.partitionBy("customer_id", *group_cols).orderBy("month")
            ),
        )
    )

    def count_new_customers(level: str) -> Column:
        is_new = F.col("seen_before").isNull() | (
            F.col("seen_before") < period_start("month", level)
        )
        return F.count_if(is_new).alias(f"new_in_{level}")

    def build_period_struct(level: str) -> Column:
        return F.struct(
            F.lit(level).alias("time_level"),
            period_start("month", level).alias("period_start"),
            F.col(f"new_in_{level}").alias("newcomers"),
        )

    return (
        expanded.groupBy(*group_cols, "month")
        .agg(
            F.sum("orders").alias("orders"),
            total("revenue").alias("revenue"),
            *map(count_new_customers, _TIME_LEVELS),
        )
        .select(
            *group_cols,
            "orders",
            "revenue",
            F.inline(F.array(*map(build_period_struct, _TIME_LEVELS))),
        )
        .groupBy("time_level", "period_start", *group_cols)
        .agg(
            F.sum("orders").alias("total_orders"),
            total("revenue").alias("total_revenue"),
            F.sum("newcomers").alias("unique_customers"),
        )
    )


def monthly_growth(fact: DataFrame) -> DataFrame:
    """Return monthly revenue per category with month-over-month and year-over-year ratios and a YTD total."""
    monthly_totals = fact.groupBy(
        "category", F.trunc("order_date", "month").alias("order_month")
    ).agg(sum_or_zero("revenue").alias("monthly_revenue"))
    category_window = Window.partitionBy("category").orderBy(month_index("order_month"))
    ytd_window = Window.partitionBy("category", F.year("order_month")).orderBy(
        "order_month"
    )

    def compute_growth_ratio(baseline_col: str) -> Column:
        return F.when(
            F.col(baseline_col) > 0, safe_divide("monthly_revenue", baseline_col)
        )

    return monthly_totals.withColumns(
        {
            "previous_month_revenue": F.max("monthly_revenue").over(
                category_window.rangeBetween(-1, -1)
            ),
            "previous_year_revenue": F.max("monthly_revenue").over(
                category_window.rangeBetween(-12, -12)
            ),
        }
    ).withColumns(
        {
            "month_ratio": compute_growth_ratio("previous_month_revenue"),
            "year_ratio": compute_growth_ratio("previous_year_revenue"),
            "year_to_date": F.sum("monthly_revenue")
            .over(ytd_window)
            .cast(MONEY_TOTAL_TYPE),
        }
    )


def revenue_restatement(fact: DataFrame) -> DataFrame:
    """Compare booked revenue, which multiplies by quantity twice, with unit price times quantity."""
    booked = F.col("revenue")
    restated = F.col("unit_price") * F.col("quantity")
    is_comparable = booked.isNotNull() & F.col("unit_price").isNotNull()
    return (
        fact.groupBy("year", "month", "category")
        .agg(
            F.count("*").alias("total_rows"),
            F.count_if(is_comparable).alias("comparable_rows"),
            F.count_if(booked != restated).alias("changed_rows"),
            sum_or_zero(F.when(is_comparable, booked)).alias("booked_revenue"),
            zero_if_null(F.sum(F.when(is_comparable, restated)))
            .cast("decimal(32,2)")
            .alias("restated_revenue"),
        )
        .withColumns(
            {
                "overstatement": F.expr("booked_revenue - restated_revenue").cast(
                    "decimal(32,2)"
                ),
                "booked_ratio": safe_divide("booked_revenue", "restated_revenue"),
            }
        )
    )


def late_load_restatement(fact: DataFrame) -> DataFrame:
    """Return each order month's cumulative loaded revenue and share of its total, by load delay in months."""
    months_late = F.greatest(
        month_index(utc_date("processed_timestamp")) - month_index("order_date"),
        F.lit(0),
    )
    month_window = Window.partitionBy("order_month")
    return (
        fact.groupBy(
            F.trunc("order_date", "month").alias("order_month"),
            months_late.alias("months_late"),
        )
        .agg(
            F.count("*").alias("loaded_rows"),
            sum_or_zero("revenue").alias("loaded_revenue"),
        )
        .withColumn(
            "revenue_known",
            F.sum("loaded_revenue")
            .over(month_window.orderBy("months_late"))
            .cast(MONEY_TOTAL_TYPE),
        )
        .withColumn(
            "share_known",
            safe_divide("revenue_known", F.sum("loaded_revenue").over(month_window)),
        )
    )
