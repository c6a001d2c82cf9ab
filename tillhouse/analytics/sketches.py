"""Approximate aggregations that shuffle mergeable, bounded-size sketches instead of rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import period_start
from tillhouse.functions.keys import feed
from tillhouse.schemas import SALES_COLUMNS

# 2^14 registers: at most 16 KiB per sketch, with a standard error of 0.8%.
_LOG_REGISTERS = 14
# Counters tracked per column. Keeps the count error below 0.1% of the total row count.
_TRACKED_KEYS = 4096
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5000


def daily_customer_sketches(fact: DataFrame) -> DataFrame:
    """Return the order count and a HyperLogLog customer sketch per region and day, to be persisted for reuse."""
    return fact.groupBy("order_date", "region").agg(
        F.count("*").alias("orders"),
        _distinct_count_sketch("customer_id").alias("customers"),
    )


def approx_unique_customers(daily_sketches: DataFrame) -> DataFrame:
    """Estimate monthly, yearly and all-time distinct customers per region by merging daily sketches."""
    periods = [
        F.struct(
            F.lit(level).alias("time_level"),
            period_start("order_date", level).alias("period_start"),
        )
        for level in ("month", "year", "all")
    ]
    return (
        daily_sketches.select(
            "region", "orders", "customers", F.inline(F.array(*periods))
        )
        .groupBy("region", "time_level", "period_start")
        .agg(
            F.sum("orders").alias("total_orders"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "unique_customers"
            ),
        )
    )


def approx_order_value_quantiles(
    fact: DataFrame, percentiles: tuple[int, ...] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate sales amount percentiles by year and category. Results are observed values, not interpolated."""
    quantiles = F.percentile_approx(
        "sales_amount", [percent / 100 for percent in percentiles], _QUANTILE_ACCURACY
    )
    return (
        fact.filter("sales_amount IS NOT NULL")
        .groupBy(F.year("order_date").alias("order_year"), "category")
        .agg(
            F.count("*").alias("order_count"),
            F.map_from_arrays(F.lit(list(percentiles)), quantiles).alias("values"),
        )
        .select(
            "order_year",
            "category",
            "order_count",
            F.explode("values").alias("percentile", "order_value"),
        )
        .select("order_year", "category", "percentile", "order_count", "order_value")
    )


def approx_frequent_keys(
    raw: DataFrame,
    columns: tuple[str, ...] = ("customer_id", "product_id", "source_file"),
    min_support: float = 0.01,
) -> DataFrame:
    """Find values that occur in at least a `min_support` fraction of rows, using a one-pass frequent-items sketch.

    The threshold is lowered by 10%, which exceeds the sketch's error bound, so there are no false negatives.
    """
    threshold = 0.9 * min_support
    top_k = int(1 / threshold) + 2
    max_items_tracked = max(_TRACKED_KEYS, 36 * top_k)
    sketches = [
        F.expr(f"approx_top_k({name}, {top_k}, {max_items_tracked})").alias(name)
        for name in columns
    ]
    return (
        raw.agg(F.count("*").alias("total_rows"), *sketches)
        .unpivot("total_rows", list(columns), "column_name", "leaders")
        .select(
            "column_name",
            F.inline("leaders").alias("key_value", "estimated_rows"),
            "total_rows",
        )
        .filter(
            F.col("key_value").isNotNull()
            & (F.col("estimated_rows") >= F.col("total_rows") * threshold)
        )
    )


def approx_column_profile(raw: DataFrame) -> DataFrame:
    """Return null count, maximum length and approximate distinct count per feed and sales column."""
    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("total_rows"),
            F.expr(f"count_if({name} IS NULL) AS null_rows"),
            F.expr(f"max(length({name})) AS max_length"),
            F.hll_sketch_estimate(_distinct_count_sketch(name)).alias(
                "distinct_values"
            ),
        )
        for name in SALES_COLUMNS
    ]
    feed_profiles = raw.groupBy(feed("source_file").alias("feed")).agg(
        F.array(*profiles).alias("profiles")
    )
    return feed_profiles.select("feed", F.inline("profiles"))


def _distinct_count_sketch(col_name: str) -> Column:
    """Build an HLL sketch of non-null values, hashing them first because `hll_sketch_agg` skips empty strings."""
    return F.hll_sketch_agg(
        F.expr(f"if({col_name} IS NULL, NULL, xxhash64({col_name}))"), _LOG_REGISTERS
    )
