"""Market basket analysis of products that a customer orders on the same day."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import safe_divide
from tillhouse.operators.lookups import Lookup
from tillhouse.runtime.folders import write_parquet
from tillhouse.runtime.parallel import run_concurrently
from tillhouse.runtime.workspace import materialize, scratch_folder

_BASKET_KEYS = ["customer_id", "order_date"]
_PAIR_KEYS = ["product_a", "product_b"]
# Large baskets are split into blocks of about this many products, and the block pairs are distributed across tasks.
_PRODUCTS_PER_BLOCK = 128


def products_bought_together(
    fact_df: DataFrame,
    min_baskets: int = 3,
    support_divisor: int = 10_000,
    large_basket: int = 32,
) -> DataFrame:
    """Return frequent product pairs with their basket counts, confidence and lift.

    A basket is the set of products one customer orders on one day. A pair must appear in at least
    `min_baskets` baskets and in at least `1 / support_divisor` of all baskets. Counts are exact,
    and baskets are never truncated.

    Products below the minimum support are pruned first, which bounds basket size at
    `support_divisor` times the mean, regardless of table size. The `large_basket` size threshold
    only selects the counting strategy; see `_count_frequent_pairs`.
    """
    spark = fact_df.sparkSession
    with scratch_folder(spark, "baskets") as scratch_dir:
        items_df = write_parquet(
            fact_df.select(*_BASKET_KEYS, "product_id").distinct(),
            f"{scratch_dir}/items",
        )
        num_baskets, product_counts_df = run_concurrently(
            spark,
            items_df.select(*_BASKET_KEYS).distinct().count,
            lambda: write_parquet(
                items_df.groupBy("product_id").count(), f"{scratch_dir}/products"
            ),
        )
        min_support = max(min_baskets, math.ceil(num_baskets / support_divisor))
        frequent_products = Lookup.store(
            product_counts_df.filter(F.col("count") >= min_support),
            f"{scratch_dir}/frequent",
        )
        items_df = write_parquet(
            frequent_products.join(items_df, "product_id", "semi"),
            f"{scratch_dir}/frequent_items",
        )
        pairs_df = _count_frequent_pairs(
            items_df, min_support, large_basket, scratch_dir
        )
        rules_df = (
            pairs_df.join(
                frequent_products.table.toDF("product_a", "a_baskets"), "product_a"
            )
            .join(frequent_products.table.toDF("product_b", "b_baskets"), "product_b")
            .select(
                *_PAIR_KEYS,
                "pair_baskets",
                "a_baskets",
                "b_baskets",
                safe_divide("pair_baskets", "a_baskets").alias("confidence_a_to_b"),
                safe_divide("pair_baskets", "b_baskets").alias("confidence_b_to_a"),
                (
                    safe_divide("pair_baskets", "a_baskets")
                    * num_baskets
                    / F.col("b_baskets")
                ).alias("lift"),
            )
        )
        return materialize(rules_df, "product_pairs")


def _count_frequent_pairs(
    items_df: DataFrame, min_support: int, large_basket: int, scratch_dir: str
) -> DataFrame:
    """Count pairs that appear in at least `min_support` baskets, without enumerating all pairs in large baskets.

    Pairs in small baskets are fully enumerated. A pair absent from every small basket can only
    qualify if both its products appear in at least `min_support` large baskets, so large baskets
    enumerate pairs only among those products. Any other candidate that can still reach the minimum
    support is looked up in the large baskets containing its rarer product, of which there are
    fewer than `min_support`.
    """
    large_lookup = Lookup.store(
        items_df.groupBy(*_BASKET_KEYS).count().filter(F.col("count") > large_basket),
        f"{scratch_dir}/large",
    )
    small_df = (
        large_lookup.join(items_df, _BASKET_KEYS, "anti")
        .groupBy(*_BASKET_KEYS)
        .agg(F.collect_list("product_id").alias("products"))
    )
    small_pairs_df, large_items_df = run_concurrently(
        items_df.sparkSession,
        lambda: write_parquet(
            _listed_pairs(small_df.withColumn("others", F.col("products"))),
            f"{scratch_dir}/small_pairs",
        ),
        lambda: write_parquet(
            large_lookup.join(items_df, _BASKET_KEYS), f"{scratch_dir}/large_items"
        ),
    )
    large_counts_df = write_parquet(
        large_items_df.groupBy("product_id").count(), f"{scratch_dir}/large_counts"
    )
    frequent_in_large_df = large_counts_df.filter(F.col("count") >= min_support)
    large_pairs_df = _listed_pairs(
        _build_block_pairs(
            large_items_df.join(frequent_in_large_df, "product_id", "semi")
        )
    )

    candidates_df = (
        small_pairs_df.join(large_counts_df.toDF("product_a", "large_a"), "product_a")
        .join(large_counts_df.toDF("product_b", "large_b"), "product_b")
        .filter(
            f"least(large_a, large_b) < {min_support} AND pair_baskets + least(large_a, large_b) >= {min_support}"
        )
        .selectExpr(
            *_PAIR_KEYS, "if(large_a < large_b, product_a, product_b) AS product_id"
        )
    )
    candidate_matches_df = (
        candidates_df.join(large_items_df, "product_id")
        .withColumn(
            "product_id", F.expr("if(product_id = product_a, product_b, product_a)")
        )
        .join(large_items_df, [*_BASKET_KEYS, "product_id"], "semi")
        .selectExpr(*_PAIR_KEYS, "1L AS pair_baskets")
    )
    return (
        small_pairs_df.unionByName(large_pairs_df)
        .unionByName(candidate_matches_df)
        .groupBy(*_PAIR_KEYS)
        .agg(F.sum("pair_baskets").alias("pair_baskets"))
        .filter(F.col("pair_baskets") >= min_support)
    )


def _build_block_pairs(items_df: DataFrame) -> DataFrame:
    """Hash each basket's `count` items into blocks and spread all (`products`, `others`) block pairs across tasks."""
    blocks_df = (
        items_df.withColumn("blocks", F.ceil(F.col("count") / _PRODUCTS_PER_BLOCK))
        .groupBy(
            *_BASKET_KEYS,
            "blocks",
            F.pmod(F.hash("product_id"), "blocks").alias("block"),
        )
        .agg(F.collect_list("product_id").alias("products"))
        .withColumn("partner", F.expr("explode(sequence(0, blocks - 1))"))
    )
    swapped_df = blocks_df.selectExpr(
        *_BASKET_KEYS, "partner AS block", "block AS partner", "products AS others"
    )
    # The data is small until it is exploded into pairs, so set the partition count to prevent AQE coalescing.
    join_keys = [*_BASKET_KEYS, "block", "partner"]
    num_partitions = items_df.sparkSession.sparkContext.defaultParallelism
    return blocks_df.repartition(num_partitions, *join_keys).join(
        swapped_df.repartition(num_partitions, *join_keys), join_keys
    )


def _listed_pairs(lists: DataFrame) -> DataFrame:
    return (
        lists.selectExpr("others", "explode(products) AS product_a")
        .selectExpr("product_a", "explode(others) AS product_b")
        .filter("product_a < product_b")
        .groupBy(*_PAIR_KEYS)
        .agg(F.count("*").alias("pair_baskets"))
    )
