"""Forecast daily revenue by region."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.measures import zero_if_null, safe_divide, sum_or_zero
from tillhouse.runtime.workspace import materialize

# Half-life multiplier for order value, which is far noisier than the order rate.
_VALUE_MEMORY = 12
# Pseudo-count added to observed and expected orders, shrinking each weekday factor towards 1.
_WEEKDAY_PRIOR_WEIGHT = 1.0


def daily_revenue_forecast(
    fact_df: DataFrame, cutoff: date, horizon_days: int = 28, half_life_days: float = 28
) -> DataFrame:
    """Return predicted and actual daily revenue for `horizon_days` from `cutoff`, per region with prior orders.

    The forecast is the product of the region's daily order rate, its mean order value and a
    weekday seasonality factor pooled across regions. All history is used, with exponentially
    decaying weights. Each region's series starts at its first order, and missing days are zero-filled.
    """
    # Day 0 is the cutoff.
    day, revenue = F.col("day"), F.col("revenue")
    daily_df = (
        fact_df.filter(F.col("order_date") < F.date_add(F.lit(cutoff), horizon_days))
        .groupBy("region", F.datediff("order_date", F.lit(cutoff)).alias("day"))
        .agg(F.count("*").alias("orders"), sum_or_zero("revenue").alias("revenue"))
    )
    daily_df = materialize(daily_df, "daily_revenue")
    calendar_df = (
        daily_df.filter(day < 0)
        .groupBy("region")
        .agg(F.sequence(F.min(day), F.lit(horizon_days - 1)).alias("days"))
    )
    series_df = (
        calendar_df.select("region", F.explode("days").alias("day"))
        .alias("calendar")
        .join(
            daily_df.alias("seen"),
            F.expr("calendar.region <=> seen.region AND calendar.day = seen.day"),
            "left",
        )
        .select(
            "calendar.*",
            zero_if_null("orders").alias("orders"),
            zero_if_null(revenue).alias("revenue"),
        )
        .withColumn("weekday", F.pmod(day, F.lit(7)))
    )

    rate_weight, value_weight = (
        F.when(day < 0, F.pow(2.0, day / half_life_days / multiplier))
        for multiplier in (1, _VALUE_MEMORY)
    )
    weekday_stats_df = series_df.groupBy("region", "weekday").agg(
        F.sum(rate_weight).alias("exposure"),
        F.sum(rate_weight * F.col("orders")).alias("orders"),
        F.sum(value_weight * revenue).alias("earned"),
        F.sum(value_weight * F.col("orders")).alias("earning_orders"),
        zero_if_null(F.max(F.when(day.between(-7, -1), revenue))).alias(
            "last_week_revenue"
        ),
        F.collect_list(F.when(day >= 0, F.struct(day, revenue))).alias("ahead"),
    )
    region_window = Window.partitionBy("region")
    weekday_window = Window.partitionBy("weekday")
    expected_orders, observed_orders = (
        zero_if_null(F.sum(orders).over(weekday_window)) + _WEEKDAY_PRIOR_WEIGHT
        for orders in (F.expr("pace * exposure"), "orders")
    )
    return (
        weekday_stats_df.withColumn(
            "pace",
            safe_divide(
                F.sum("orders").over(region_window),
                F.sum("exposure").over(region_window),
            ),
        )
        .withColumn(
            "value",
            zero_if_null(
                safe_divide(
                    F.sum("earned").over(region_window),
                    F.sum("earning_orders").over(region_window),
                )
            ),
        )
        .withColumn(
            "predicted_revenue",
            F.greatest(
                F.expr("pace * value") * observed_orders / expected_orders, F.lit(0.0)
            ),
        )
        .select("region", F.inline("ahead"), "last_week_revenue", "predicted_revenue")
        .withColumn("day", F.date_add(F.lit(cutoff), day))
        .withColumnsRenamed({"day": "forecast_date", "revenue": "actual_revenue"})
    )
