"""Tests for block-partitioned windows, lookup joins, graph algorithms and basket counts against reference results."""

import random
from collections import Counter
from itertools import accumulate, combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import make_fact_df, order
from tests.comparison import assert_tables_equal, rows_of, run_sql, sorted_column_values
from tillhouse.analytics import baskets as basket_counts
from tillhouse.analytics.baskets import products_bought_together
from tillhouse.analytics.queries import product_purchase_rank
from tillhouse.operators import graphs, ordering
from tillhouse.operators.graphs import connected_components, page_rank
from tillhouse.operators.lookups import Lookup


def reference_page_rank(nodes: list, weights: Counter) -> dict:
    """Compute PageRank scores by solving the linear system for the stationary distribution."""
    index = {node: i for i, node in enumerate(nodes)}
    transitions = np.zeros((len(nodes), len(nodes)))
    for (source, target), weight in weights.items():
        transitions[index[target], index[source]] = weight
    transitions[:, transitions.sum(axis=0) == 0] = 1
    system = np.eye(len(nodes)) - 0.85 * transitions / transitions.sum(axis=0)
    return dict(
        zip(nodes, np.linalg.solve(system, np.full(len(nodes), 0.15 / len(nodes))))
    )


@pytest.mark.parametrize(("size", "reach"), [(200, 1), (200, 7), (12, 5)])
def test_lookback_crosses_block_boundaries(spark, as_at_scale, size, reach):
    rows = [("hot" if position % 4 else None, position) for position in range(size)]
    lookback_df = ordering.with_lookback_columns(
        spark.createDataFrame(rows, "key string, position int"),
        by=["key"],
        order=["position"],
        reach=reach,
        columns=lambda window: {
            "before": F.collect_list("position").over(window.rowsBetween(-reach, -1))
        },
    )
    expected = [
        (position, [p for k, p in rows[:position] if k == key][-reach:])
        for key, position in rows
    ]
    assert rows_of(lookback_df.drop("key")) == expected


def test_running_sums_continue_across_blocks(spark, as_at_scale):
    blocks_df = ordering.with_range_blocks(spark.range(100), ["id"])
    assert blocks_df.select("block").distinct().count() > 1
    sums_df = ordering.running_sums(blocks_df, [], ["id"], {"ids": F.col("id")})
    assert rows_of(sums_df) == [
        (i, running_sum, 4950) for i, running_sum in enumerate(accumulate(range(100)))
    ]


def test_value_positions_match_sorted_list(spark):
    values = sorted(
        random.Random(1).choices([-1e9, -2.5, -0.01, 0.0, 0.01, 1.0, 1.01, 7e5], k=100)
    )
    positions_df = ordering.value_positions(
        spark.createDataFrame([(value,) for value in values], "x double"), [], "x"
    )
    expected = [
        (x, values.index(x) + 1, values.index(x) + values.count(x), 100)
        for x in sorted(set(values))
    ]
    assert rows_of(positions_df) == expected


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("size_bytes", [0, 2**40], ids=["broadcast", "salted"])
def test_lookup_join_matches_plain_join(spark, how, size_bytes):
    df = spark.range(3000).selectExpr(
        "id", "CASE id % 4 WHEN 0 THEN 2 WHEN 1 THEN 3 WHEN 2 THEN id END AS key"
    )
    lookup_df = spark.range(0, 2000, 2).selectExpr(
        "id AS key", "explode(array('a', 'b')) AS label"
    )
    assert_tables_equal(
        Lookup(lookup_df, size_bytes).join(df, "key", how),
        df.join(lookup_df, "key", how),
    )


def test_large_lookup_distributes_hot_key_across_tasks(spark, as_at_scale):
    skewed_df = spark.range(30_000).selectExpr("id", "if(id % 2 = 0, 0, id) AS key")
    lookup = Lookup.store(spark.range(30_000).toDF("key"))
    assert lookup.size_bytes > 30_000 * 8
    task_counts_df = (
        lookup.join(skewed_df, "key")
        .select(F.spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
    )
    assert max(sorted_column_values(task_counts_df, "count")) < 30_000 / 5


def test_connected_components_of_chain_star_and_cycle(spark):
    chain = random.Random(1).sample(range(300), 300)
    star = [(leaf, 1050) for leaf in range(1000, 1050)]
    edges = [
        (max(edge), min(edge))
        for edge in [*pairwise(chain), *star, *pairwise([2000, 2002, 2001, 2003, 2000])]
    ]
    roots_df = connected_components(spark.createDataFrame(edges, "node int, root int"))
    non_root_nodes = sorted({node for edge in edges for node in edge if node % 1000})
    assert rows_of(roots_df) == [(node, node // 1000 * 1000) for node in non_root_nodes]


def test_page_rank_handles_spider_trap_and_dangling_and_isolated_nodes(spark):
    weights = Counter({(0, 1): 1, (1, 0): 1, (2, 0): 5, (2, 3): 1, (4, 2): 2})
    edges_df = spark.createDataFrame(
        [(*edge, n) for edge, n in weights.items()],
        "source long, target long, weight long",
    )
    scores_df = page_rank(spark.range(6).toDF("node"), edges_df).select("node", "score")
    assert dict(rows_of(scores_df)) == pytest.approx(
        reference_page_rank(list(range(6)), weights), rel=1e-3
    )


def test_product_rank_matches_page_rank_of_consecutive_purchases(spark, data_dir):
    purchases_sql = (
        "SELECT DISTINCT customer_id, order_date, order_id, product_id FROM sales_fact"
    )
    purchases = rows_of(run_sql(purchases_sql, data_dir))
    edges = [
        (a[-1], b[-1])
        for a, b in pairwise(purchases)
        if a[0] == b[0] and a[-1] != b[-1]
    ]
    out_degree, in_degree = (Counter(endpoints) for endpoints in zip(*edges))
    scores = reference_page_rank(
        sorted({purchase[-1] for purchase in purchases}), Counter(edges)
    )
    expected = [
        (name, in_degree[name], out_degree[name], pytest.approx(score, rel=1e-3))
        for name, score in scores.items()
    ]
    ranks = rows_of(product_purchase_rank(spark, data_dir))
    assert ranks == expected
    assert sum(rank[-1] for rank in ranks) == pytest.approx(1)


@pytest.mark.parametrize("large_basket", [1, 4, 100])
def test_pair_counts_are_exact_for_any_large_basket_threshold(spark, large_basket):
    rng = random.Random(1)
    products = [f"P{number:02d}" for number in range(40)]
    baskets = [rng.sample(products[:15], rng.randint(1, 4)) for _ in range(80)]
    baskets += [rng.sample(products, 20) for _ in range(6)]
    rows = [
        order("O", customer_id=f"C{n}", product_id=name)
        for n, basket in enumerate(baskets)
        for name in basket
    ]
    counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    pairs_df = products_bought_together(
        make_fact_df(spark, *rows, *rows), large_basket=large_basket
    )
    expected = sorted((*pair, count) for pair, count in counts.items() if count >= 3)
    assert (
        rows_of(pairs_df.select("product_a", "product_b", "pair_baskets")) == expected
    )


def max_task_share(df, work_expr: str = "1") -> float:
    """Return the busiest task's fraction of the total work, weighting each row by `work_expr`."""
    task_work_df = (
        df.selectExpr("spark_partition_id() AS task", f"{work_expr} AS work")
        .groupBy("task")
        .sum("work")
    )
    return max(workloads := sorted_column_values(task_work_df, "sum(work)")) / sum(
        workloads
    )


def test_large_basket_pair_generation_is_distributed_across_tasks(spark, monkeypatch):
    task_shares = []
    original_listed_pairs = basket_counts._listed_pairs

    def spy_listed_pairs(product_lists_df):
        if not product_lists_df.isEmpty():
            task_shares.append(
                max_task_share(product_lists_df, "size(products) * size(others)")
            )
        return original_listed_pairs(product_lists_df)

    monkeypatch.setattr(basket_counts, "_listed_pairs", spy_listed_pairs)
    basket_df = spark.range(1000).selectExpr(
        "'C' AS customer_id", "date'2024-01-01' AS order_date", "id AS product_id"
    )
    assert products_bought_together(basket_df, min_baskets=1).count() == 1000 * 999 // 2
    assert max(task_shares) < 0.3


def test_page_rank_distributes_hub_edges_across_tasks(spark, as_at_scale, monkeypatch):
    task_shares = []
    original_converged_scores = graphs._converged_scores

    def spy_converged_scores(transitions_df, *args):
        task_shares.append(max_task_share(transitions_df.filter("node = 0")))
        return original_converged_scores(transitions_df, *args)

    monkeypatch.setattr(graphs, "_converged_scores", spy_converged_scores)
    weights = Counter({(0, leaf): leaf % 3 + 1 for leaf in range(1, 400)} | {(1, 0): 1})
    edges_df = spark.createDataFrame(
        [(*edge, n) for edge, n in weights.items()],
        "source long, target long, weight long",
    )
    scores_df = page_rank(spark.range(400).toDF("node"), edges_df).select(
        "node", "score"
    )
    assert dict(rows_of(scores_df)) == pytest.approx(
        reference_page_rank(list(range(400)), weights), rel=1e-3
    )
    assert task_shares[0] < 0.25
