"""Item-based product recommendations from co-purchase history."""

import math

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType

from tillhouse.models import basket_blocks
from tillhouse.operators.lookups import Lookup
from tillhouse.operators.ordering import running_sums, with_range_blocks
from tillhouse.runtime.parallel import run_concurrently
from tillhouse.runtime.workspace import materialize

cloudpickle.register_pickle_by_value(basket_blocks)

# Target number of product pairs per task. A product that exceeds this on its own is hot and is split across tasks.
_PAIRS_PER_BLOCK = 2**22
# Each customer's best-seller ranks are distributed across tasks in chunks of this size.
_RANKS_PER_RUN = 1024
# Subtracted from every co-purchase count (absolute discounting), since a single co-purchase is mostly noise.
_DISCOUNT = 0.75


def product_recommendations(history: DataFrame, n: int = 10) -> DataFrame:
    """Return the top `n` products by score for each customer, excluding those already purchased.

    The affinity of product A to product B is the discounted fraction of A's buyers who also bought
    B at any time. A candidate's score is its share of all purchases plus the maximum affinity to it
    from any product the customer has purchased.

    Every co-purchased pair counts, but a shared account that owns most of the catalogue does not
    cause a pair explosion. A product has the same affinity to all products co-purchased only by its
    `widest` buyer (the one with the largest basket), so that buyer's product list, sorted by
    popularity, represents those pairs.

    The exact top `n` are therefore within the first `n + owned` ranks of the best-seller list, a
    purchased product's related list, or the list of that product's `widest` buyer, where `owned` is
    the customer's basket size. No list is read beyond that depth.

    Each product's related list is built and consumed in the task that receives its buyers' baskets,
    so pairs are neither shuffled nor materialized, except for the lists of the few hot products.
    """
    customer_products = materialize(
        history.select("customer_id", "product_id").distinct(), "owned_products"
    )
    best_sellers, customers = run_concurrently(
        history.sparkSession,
        lambda: Lookup.store(_rank_best_sellers(customer_products)),
        lambda: Lookup.store(
            customer_products.groupBy("customer_id").agg(F.count("*").alias("owned"))
        ),
    )
    purchases = customers.join(customer_products, "customer_id")
    products = Lookup.store(
        _with_product_codes(
            best_sellers.join(_product_buyer_stats(purchases), "product_id").drop(
                "place", "popularity"
            )
        )
    )
    is_hot = F.col("pairs") > _PAIRS_PER_BLOCK
    pair_count, total_purchases, hot_codes = products.table.select(
        F.sum(F.when(~is_hot, F.col("pairs"))),
        F.max("all_purchases"),
        F.collect_list(F.when(is_hot, F.col("code"))),
    ).first()
    num_blocks = max(
        math.ceil((pair_count or 0) / _PAIRS_PER_BLOCK),
        2 * history.sparkSession.sparkContext.defaultParallelism,
    )
    scorer = basket_blocks.BasketBlocks(
        num_blocks, hot_codes, total_purchases, _DISCOUNT, n
    )
    related = _score_candidates_by_blocks(customer_products, products, scorer)
    if hot_codes:
        hot_products = F.broadcast(
            products.table.filter(is_hot).select("product_id", "buyers", "widest")
        )
        hot_purchases = materialize(
            purchases.join(hot_products, "product_id"), "crowded_purchases"
        )
        related = related.unionByName(
            _score_candidates_by_lists(
                hot_purchases, customer_products, best_sellers, n
            )
        )
    popular = best_sellers.join(
        _candidate_best_seller_ranks(customers.table, n), "place"
    )
    rank_window = Window.partitionBy("customer_id").orderBy(
        F.desc("score"), "product_id"
    )
    return (
        related.unionByName(
            popular.selectExpr("customer_id", "product_id", "popularity AS score")
        )
        .unionByName(
            customer_products.withColumn("bought", F.lit(True)),
            allowMissingColumns=True,
        )
        .groupBy("customer_id", "product_id")
        .agg(F.max("score").alias("score"), F.count("bought").alias("bought"))
        .filter("bought = 0")
        .select(
            "customer_id",
            F.row_number().over(rank_window).alias("recommendation_rank"),
            "product_id",
            "score",
        )
        .filter(F.col("recommendation_rank") <= n)
    )


def _score_candidates_by_blocks(
    customer_products: DataFrame, products: Lookup, scorer: basket_blocks.BasketBlocks
) -> DataFrame:
    """Return each customer's top unpurchased products, scored from their purchases of non-hot products."""
    block = F.when(~F.col("code").isin(scorer.crowded), F.col("code") % scorer.blocks)
    items = F.sort_array(F.collect_list(F.col("code") - F.shiftleft("owners", 32)))
    baskets = (
        products.join(customer_products.filter("customer_id IS NOT NULL"), "product_id")
        .select("customer_id", "code", "owners")
        .repartition("customer_id")
        .groupBy("customer_id")
        .agg(items.alias("items"), F.collect_set(block).alias("blocks"))
        .select("customer_id", "items", F.explode("blocks").alias("block"))
    )
    schema = (
        customer_products.select("customer_id")
        .schema[:]
        .add("code", ArrayType(IntegerType()))
    )
    rank_window = Window.partitionBy("customer_id").orderBy(F.desc("score"), "code")
    top_candidates = (
        baskets.repartitionById(scorer.blocks, "block")
        .groupBy("block")
        .applyInArrow(
            lambda baskets: scorer.best(baskets),
            schema.add("score", ArrayType(DoubleType())),
        )
        .repartition(scorer.blocks, "customer_id")
        .select("customer_id", F.inline(F.arrays_zip("code", "score")))
        .groupBy("customer_id", "code")
        .agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= scorer.n)
    )
    return products.join(materialize(top_candidates, "best_related"), "code").select(
        "customer_id", "product_id", "score"
    )


def _score_candidates_by_lists(
    purchases: DataFrame, customer_products: DataFrame, best_sellers: Lookup, n: int
) -> DataFrame:
    """Score the candidates related to `purchases` without sending all of a product's buyers to one task."""
    customer_lists = Lookup.store(_customer_lists(customer_products, best_sellers))
    related_lists = Lookup.store(
        _related_lists(
            _compute_affinities(purchases, customer_products, customer_lists),
            best_sellers,
        )
    )
    related = _top_list_candidates(
        related_lists,
        purchases.selectExpr("customer_id", "owned", "product_id AS list"),
        n,
    )
    largest_basket_refs = purchases.groupBy(
        "customer_id", "owned", F.col("widest").alias("list")
    ).agg(((1 - _DISCOUNT) / F.min("buyers")).alias("affinity"))
    largest_basket_candidates = _top_list_candidates(
        customer_lists, largest_basket_refs, n
    )
    return related.selectExpr(
        "customer_id", "related AS product_id", "score"
    ).unionByName(
        largest_basket_candidates.selectExpr(
            "customer_id", "related AS product_id", "score + affinity AS score"
        )
    )


def _top_list_candidates(
    ranked_lists: Lookup, list_refs: DataFrame, n: int
) -> DataFrame:
    """Return the scored `related` products in each referenced `list` that could be in the customer's top `n`."""
    chunks = ranked_lists.join(_candidate_chunks(list_refs, n), ["list", "first"])
    return chunks.selectExpr(
        *list_refs.columns, "inline(slice(run, 1, int(depth - first + 1)))"
    )


def _candidate_chunks(rows: DataFrame, n: int) -> DataFrame:
    """Explode to one row per chunk start rank (`first`), up to a `depth` that covers `n` unpurchased products."""
    chunk_starts = F.explode(F.expr(f"sequence(1, depth, {_RANKS_PER_RUN})"))
    return rows.withColumn("depth", F.col("owned") + n).withColumn(
        "first", chunk_starts
    )


def _candidate_best_seller_ranks(customers: DataFrame, n: int) -> DataFrame:
    """Return every best-seller rank (`place`) that could be in each customer's top `n`."""
    return (
        _candidate_chunks(customers, n)
        .repartition("customer_id", "first")
        .selectExpr(
            "customer_id",
            f"explode(sequence(first, least(depth, first + {_RANKS_PER_RUN - 1}))) AS place",
        )
    )


def _rank_best_sellers(customer_products: DataFrame) -> DataFrame:
    """Rank products by buyer count (`owners`) and compute each product's share of `all_purchases`."""
    order = [F.desc("count"), F.asc("product_id")]
    products = with_range_blocks(customer_products.groupBy("product_id").count(), order)
    return running_sums(
        products, [], order, {"products": F.lit(1), "buyers": F.col("count")}
    ).selectExpr(
        "product_id",
        "running_products AS place",
        "count / whole_buyers AS popularity",
        "count AS owners",
        "whole_buyers AS all_purchases",
    )


def _product_buyer_stats(purchases: DataFrame) -> DataFrame:
    """Return each product's buyer count, largest-basket buyer (`widest`) and pair count from all other buyers."""
    largest_basket_buyer = F.max(F.struct("owned", "customer_id"))["customer_id"]
    pair_count = (F.sum("owned") - F.max("owned")).alias("pairs")
    return purchases.groupBy("product_id").agg(
        F.count("*").alias("buyers"), largest_basket_buyer.alias("widest"), pair_count
    )


def _with_product_codes(products: DataFrame) -> DataFrame:
    """Add a sequential integer `code` in `product_id` order."""
    numbered = running_sums(
        with_range_blocks(products, ["product_id"]),
        [],
        ["product_id"],
        {"rows": F.lit(1)},
    )
    return numbered.select(
        *products.columns, F.col("running_rows").cast("int").alias("code")
    )


def _compute_affinities(
    purchases: DataFrame, customer_products: DataFrame, customer_lists: Lookup
) -> DataFrame:
    """Compute each product's `affinity` to its co-purchased (`related`) products.

    Pairs are generated from every buyer except the one with the largest basket (`widest`). That
    buyer's purchases are then joined to the pairs, so the counts include all buyers.
    """
    other_purchases = purchases.filter("customer_id != widest").withColumnRenamed(
        "customer_id", "list"
    )
    # Each row explodes into many, so the partition count must not be derived from the input size.
    num_partitions = int(
        purchases.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    pair_counts = (
        customer_lists.join(
            other_purchases.repartition(num_partitions, "list", "product_id"), "list"
        )
        .select(
            "product_id", "buyers", "widest", F.explode("run.related").alias("related")
        )
        .filter("product_id != related")
        .groupBy("product_id", "buyers", "widest", "related")
        .count()
    )
    purchase_flags = customer_products.selectExpr(
        "customer_id AS widest", "product_id AS related", "1 AS owns"
    )
    affinity = (F.expr("count + coalesce(owns, 0)") - _DISCOUNT) / F.col("buyers")
    return pair_counts.join(purchase_flags, ["widest", "related"], "left").select(
        "product_id", "related", affinity.alias("affinity")
    )


def _customer_lists(customer_products: DataFrame, best_sellers: Lookup) -> DataFrame:
    """Build a chunked list of each customer's products, sorted by descending popularity."""
    scored = best_sellers.join(customer_products, "product_id")
    return _chunk_ranked_lists(
        scored.selectExpr(
            "customer_id AS list", "product_id AS related", "popularity AS score"
        )
    )


def _related_lists(affinities: DataFrame, best_sellers: Lookup) -> DataFrame:
    """Build a chunked list of each product's related products, sorted by descending score."""
    candidates = affinities.selectExpr(
        "product_id AS list", "related AS product_id", "affinity"
    )
    scored = best_sellers.join(materialize(candidates, "affinities"), "product_id")
    return _chunk_ranked_lists(
        scored.selectExpr(
            "list", "product_id AS related", "popularity + affinity AS score"
        )
    )


def _chunk_ranked_lists(scored: DataFrame) -> DataFrame:
    """Rank each `list` by descending `score` and split it into chunks (`run`) keyed by start rank (`first`)."""
    order = [F.desc("score"), "related"]
    ranked = running_sums(
        with_range_blocks(scored, ["list", *order]), ["list"], order, {"rows": F.lit(1)}
    )
    chunk_start = F.expr(f"running_rows - (running_rows - 1) % {_RANKS_PER_RUN}").alias(
        "first"
    )
    chunk = F.sort_array(F.collect_list(F.struct("running_rows", "related", "score")))
    return ranked.groupBy("list", chunk_start).agg(chunk.alias("run"))
