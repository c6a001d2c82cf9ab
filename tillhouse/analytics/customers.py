"""Customer analytics: RFM scores, segment migration, cohort retention and rolling activity.

Orders are aggregated by customer and period before any window function to limit skew. Even a hot
key, such as a shared walk-in account, sends at most one row per period to a task.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.analytics.reports import customer_activity
from tillhouse.functions.dates import month_index
from tillhouse.functions.measures import (
    MONEY_TOTAL_TYPE,
    zero_if_null,
    safe_divide,
    total,
    sum_or_zero,
    value_segment,
)
from tillhouse.operators.ordering import value_positions
from tillhouse.runtime.workspace import materialize

_NUM_SCORE_BUCKETS = 5


def rfm_quintile_scores(fact_df: DataFrame, as_of: date | None = None) -> DataFrame:
    """Assign each customer RFM scores from 1 to 5 based on the exact fraction of customers ranked strictly lower.

    Each score depends only on four quintile boundaries, so just twelve values are collected and
    the customer rows are never sorted.
    """
    customers_df = customer_activity(fact_df, as_of).withColumn(
        "monetary_value", zero_if_null("monetary_value")
    )
    customers_df = materialize(customers_df, "customers")
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary_value"),
    }
    unpivoted_df = customers_df.withColumns(metrics).unpivot(
        [], list(metrics), "score", "merit"
    )
    boundaries = (
        value_positions(unpivoted_df, ["score"], "merit")
        .withColumn(
            "fifth", F.explode(F.sequence(F.lit(1), F.lit(_NUM_SCORE_BUCKETS - 1)))
        )
        .filter(
            f"(fifth * group_rows + {_NUM_SCORE_BUCKETS - 1}) DIV {_NUM_SCORE_BUCKETS} BETWEEN first_position AND last_position"
        )
        .collect()
    )
    scores = {
        score_name: sum(
            (
                (metric > row.merit).cast("int")
                for row in boundaries
                if row.score == score_name
            ),
            F.lit(1),
        )
        for score_name, metric in metrics.items()
    }
    return customers_df.withColumns(scores).withColumn(
        "rfm_code", F.format_string("%d%d%d", *scores)
    )


def segment_migration(fact_df: DataFrame) -> DataFrame:
    """Count customer transitions between value segments for consecutive years that both have orders."""
    year_pair_expr = "stack(2, year, value, NULL, year - 1, NULL, value) AS (from_year, before, after)"
    year_pairs_df = (
        fact_df.groupBy("customer_id", F.year("order_date").alias("year"))
        .agg(sum_or_zero("revenue").alias("value"))
        .selectExpr("customer_id", year_pair_expr)
        .groupBy("customer_id", "from_year")
        .agg(F.max("before").alias("before"), F.max("after").alias("after"))
    )

    def assign_segment(revenue_col: str) -> Column:
        return F.when(F.col(revenue_col).isNull(), "Inactive").otherwise(
            value_segment(F.col(revenue_col))
        )

    def has_orders(segment_col: str) -> Column:
        return F.bool_or(F.col(segment_col) != "Inactive").over(
            Window.partitionBy("from_year")
        )

    return (
        year_pairs_df.groupBy(
            "from_year",
            assign_segment("before").alias("from_segment"),
            assign_segment("after").alias("to_segment"),
        )
        .agg(
            F.count("*").alias("customers"),
            sum_or_zero("before").alias("from_revenue"),
            sum_or_zero("after").alias("to_revenue"),
        )
        .withColumn("comparable", has_orders("from_segment") & has_orders("to_segment"))
        .filter("comparable")
        .drop("comparable")
    )


def cohort_retention(fact_df: DataFrame) -> DataFrame:
    """Compute monthly retention and cumulative revenue per customer, with cohorts defined by first purchase month."""
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    return (
        fact_df.groupBy("customer_id", F.trunc("order_date", "month").alias("month"))
        .agg(total("revenue").alias("revenue"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_month",
            (month_index("month") - month_index("cohort_month")).alias("months_since"),
        )
        .agg(
            F.count("*").alias("active_customers"),
            sum_or_zero("revenue").alias("cohort_revenue"),
        )
        .withColumn("cohort_size", F.first("active_customers").over(cohort_window))
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_customers",
            safe_divide("active_customers", "cohort_size").alias("retention"),
            "cohort_revenue",
            safe_divide(
                F.sum("cohort_revenue").over(cohort_window), "cohort_size"
            ).alias("value_per_customer"),
        )
    )


def rolling_active_customers(fact_df: DataFrame, days: int = 30) -> DataFrame:
    """Compute exact distinct customers, orders and revenue over a trailing window, by region and day.

    Each purchase starts an activity interval that ends at the customer's next purchase or after
    `days` days, whichever comes first. A customer's intervals never overlap, so the active count is
    a running sum of starts minus ends. This avoids exploding each row once per day of the window.
    """
    next_purchase_day = F.lead("day").over(
        Window.partitionBy("customer_id", "region").orderBy("day")
    )
    intervals_df = (
        fact_df.groupBy("customer_id", "region", F.unix_date("order_date").alias("day"))
        .agg(F.count("*").alias("orders"), total("revenue").alias("revenue"))
        .withColumn("end", F.least(next_purchase_day, F.col("day") + days))
    )
    interval_events_expr = "stack(2, day, 1, orders, revenue, end, -1, NULL, NULL) AS (day, change, orders, revenue)"
    daily_df = (
        intervals_df.selectExpr("region", interval_events_expr)
        .groupBy("region", "day")
        .agg(
            F.sum("change").alias("change"),
            F.count("orders").alias("customers_today"),
            F.sum("orders").alias("orders"),
            sum_or_zero("revenue").alias("revenue"),
        )
    )
    cumulative_window = Window.partitionBy("region").orderBy("day")
    trailing_window = cumulative_window.rangeBetween(1 - days, 0)
    return daily_df.select(
        "region",
        F.date_from_unix_date("day").alias("order_date"),
        "customers_today",
        F.sum("change").over(cumulative_window).alias(f"customers_{days}d"),
        F.sum("orders").over(trailing_window).alias(f"orders_{days}d"),
        F.sum("revenue")
        .over(trailing_window)
        .cast(MONEY_TOTAL_TYPE)
        .alias(f"revenue_{days}d"),
    ).filter("customers_today > 0")
