"""Rankings of the product range."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.analytics.reports import product_ranking_order
from tillhouse.functions.measures import safe_divide, total, sum_or_zero
from tillhouse.operators.graphs import page_rank
from tillhouse.operators.ordering import (
    with_lookback_columns,
    running_sums,
    with_range_blocks,
)


def top_products_by_region_quarter(fact: DataFrame, n: int = 10) -> DataFrame:
    """The `n` best-earning products of every region and quarter, with their share of its revenue.

    The totals are joined and not taken from the window: a window that only ranks is cut to `n`
    rows in each task before the shuffle, however many products a large region sells.
    """
    orders = fact.withColumn("quarter_start", F.trunc("order_date", "quarter"))
    market = ["region", "quarter_start"]
    leaders = (
        orders.groupBy(*market, "product_name", "category")
        .agg(
            F.count("*").alias("order_count"),
            sum_or_zero("revenue").alias("total_revenue"),
        )
        .withColumn(
            "product_rank",
            F.row_number().over(
                Window.partitionBy(*market).orderBy(*product_ranking_order())
            ),
        )
        .filter(F.col("product_rank") <= n)
    )
    totals = orders.groupBy(F.struct(*market).alias("market")).agg(
        total("revenue").alias("whole")
    )
    return leaders.join(totals, F.struct(*market) == F.col("market")).select(
        *market,
        "product_rank",
        "product_name",
        "category",
        "order_count",
        "total_revenue",
        F.when(F.col("whole") > 0, safe_divide("total_revenue", "whole")).alias(
            "revenue_share"
        ),
    )


def product_revenue_concentration(
    fact: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank all earning products and class them by the share of revenue that better ones make."""
    products = (
        fact.groupBy("product_id")
        .agg(total("revenue").alias("total_revenue"))
        .filter("total_revenue > 0")
    )
    order = [F.desc("total_revenue"), F.asc("product_id")]
    ranked = running_sums(
        with_range_blocks(products, order),
        [],
        order,
        {"revenue": F.col("total_revenue"), "products": F.lit(1)},
    )
    ahead = (F.col("running_revenue") - F.col("total_revenue")).cast(
        "decimal(30,2)"
    ) * 100
    whole = F.col("whole_revenue").cast("decimal(30,2)")
    revenue_class = (
        F.when(ahead < whole * a_percent, "A")
        .when(ahead < whole * b_percent, "B")
        .otherwise("C")
    )
    return ranked.select(
        "product_id",
        "total_revenue",
        F.col("running_products").alias("product_rank"),
        safe_divide("running_revenue", whole).alias("cumulative_share"),
        revenue_class.alias("revenue_class"),
    )


def product_price_history(fact: DataFrame) -> DataFrame:
    """Each product's successive prices with their periods of validity.

    A day's price is its most frequent one, or the highest of those. `valid_to` is exclusive.
    """
    prices = (
        fact.filter("unit_price IS NOT NULL")
        .groupBy("product_id", "order_date", "unit_price")
        .count()
    )
    by_day = Window.partitionBy("product_id").orderBy("order_date")
    return (
        prices.groupBy("product_id", "order_date")
        .agg(
            F.max(F.struct("count", "unit_price"))["unit_price"].alias("unit_price"),
            F.sum("count").alias("orders"),
        )
        .withColumn(
            "changed", ~F.col("unit_price").eqNullSafe(F.lag("unit_price").over(by_day))
        )
        .withColumn("version", F.count_if("changed").over(by_day).cast("int"))
        .groupBy("product_id", "version", "unit_price")
        .agg(
            F.min("order_date").alias("valid_from"),
            F.sum("orders").alias("order_count"),
        )
        .withColumn(
            "valid_to",
            F.lead("valid_from").over(
                Window.partitionBy("product_id").orderBy("version")
            ),
        )
        .select(
            "product_id",
            "version",
            "unit_price",
            "valid_from",
            "valid_to",
            "order_count",
        )
    )


def purchase_transitions(fact: DataFrame) -> DataFrame:
    """How often a customer's purchase of `source` is directly followed by one of `target`."""
    sequence = ["order_date", "order_id", "product_id"]
    purchases = with_lookback_columns(
        fact.select("customer_id", *sequence).distinct(),
        by=["customer_id"],
        order=sequence,
        reach=1,
        columns=lambda window: {"source": F.lag("product_id").over(window)},
    )
    return (
        purchases.filter("source != product_id")
        .groupBy("source", F.col("product_id").alias("target"))
        .agg(F.count("*").alias("weight"))
    )


def product_purchase_rank(fact: DataFrame) -> DataFrame:
    """Rank products by how strongly customers' successive purchases lead to them."""
    ranks = page_rank(
        fact.select(F.col("product_id").alias("node")), purchase_transitions(fact)
    )
    return ranks.withColumnRenamed("node", "product_id")
