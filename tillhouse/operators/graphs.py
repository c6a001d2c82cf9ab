"""Iterative graph operators. Each pass is checkpointed to shared storage to truncate the lineage."""

from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillhouse.functions.measures import zero_if_null
from tillhouse.operators.lookups import Lookup, fits_broadcast
from tillhouse.runtime.folders import write_parquet
from tillhouse.runtime.workspace import materialize, scratch_folder

# Number of PageRank steps per checkpoint and convergence check.
_STEPS_PER_PASS = 5
# High-degree nodes are salted so that no bucket holds more than about 1 / _EDGE_SALT_BUCKETS of all edges.
_EDGE_SALT_BUCKETS = 1024


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with the smallest node in its component as `root`. Root nodes are omitted.

    `edges` has the columns `node` and `root`, where `root` is the smaller of the two. Large-star and
    small-star steps alternate (Kiveris et al., "Connected Components in MapReduce and Beyond",
    2014), so a chain converges in a logarithmic number of passes and the edge count never grows.
    """
    with scratch_folder(edges.sparkSession, "components") as scratch:
        for pass_number in count():
            edges = write_parquet(
                edges.select("node", "root").distinct(), f"{scratch}/{pass_number}"
            )
            if _is_star_forest(edges):
                return materialize(edges, "components")
            edges = write_parquet(
                _large_star(edges, f"{scratch}/{pass_number}_lowest"),
                f"{scratch}/{pass_number}_large",
            )
            edges = _small_star(edges, f"{scratch}/{pass_number}_lowest_after")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_node", "end")
    )
    return (
        endpoints.groupBy("end")
        .agg(F.expr("max(is_node) = 1 AND count(*) > 1 AS open"))
        .filter("open")
        .isEmpty()
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame, scratch: str) -> DataFrame:
    """Replace each edge's smaller endpoint, a hot key in large components, with that endpoint's minimum neighbour."""
    min_neighbours = Lookup.store(
        _min_neighbours(edges).withColumnRenamed("node", "root"), scratch
    )
    return (
        min_neighbours.join(edges, "root", "left")
        .select("node", F.coalesce("lowest", "root").alias("root"))
        .distinct()
    )


def _small_star(edges: DataFrame, scratch: str) -> DataFrame:
    """Connect each node, which may be a hot key, and all its smaller neighbours to its minimum neighbour."""
    with_min_neighbour = Lookup.store(_min_neighbours(edges), scratch).join(
        edges, "node"
    )
    return with_min_neighbour.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute `in_weight`, `out_weight` and the PageRank `score` of each `node`, within a relative `tolerance`.

    `edges` has one row per `source` and `target`, with a `weight`. The random walk teleports
    uniformly from dangling nodes. Scores are proportional to the solution of
    `mass = 1 + damping * incoming mass`. If a step changes no mass by more than `e`, every mass is
    within a relative error `e` of that solution, so the stopping criterion is a proven error bound.
    """
    with scratch_folder(nodes.sparkSession, "page_rank") as scratch:
        edges = write_parquet(edges, f"{scratch}/edges")
        weights = Lookup.store(_node_weights(nodes, edges), f"{scratch}/weights")
        transitions = write_parquet(
            _build_transitions(edges, weights, damping), f"{scratch}/moves"
        )
        # Each step shuffles or broadcasts only the masses. Lost partitions of the cached transitions
        # are reread from storage.
        strategy = "broadcast" if fits_broadcast(weights.size_bytes) else "merge"
        if strategy == "merge":
            transitions = transitions.repartition("node", "salt").sortWithinPartitions(
                "node", "salt"
            )
        try:
            scores = _converged_scores(
                transitions.persist(), strategy, tolerance, scratch
            )
        finally:
            transitions.unpersist()
        return materialize(
            weights.table.drop("out_edges").join(scores, "node"), "page_rank"
        )


def _converged_scores(
    moves: DataFrame, strategy: str, tolerance: float, scratch: str
) -> DataFrame:
    masses = moves.filter("jump_chance IS NOT NULL").selectExpr(
        "node", "salts", "1 / jump_chance AS mass"
    )
    for pass_number in count():
        for _ in range(_STEPS_PER_PASS):
            salted_masses = masses.selectExpr(
                "node", "mass", "explode(sequence(0, salts - 1)) AS salt"
            )
            masses = _propagate_mass(salted_masses.hint(strategy), moves)
        masses, metrics = _checkpoint_masses(masses, f"{scratch}/masses_{pass_number}")
        # Scores are normalized by the total mass, so their error can be slightly over twice that of a mass.
        if metrics["change"] <= tolerance / 2.5:
            return masses.select(
                "node", (F.col("mass") / metrics["total"]).alias("score")
            )
        # At the fixed point, teleported mass equals injected mass. Rescaling to restore that balance
        # removes the slowest-decaying error component.
        masses = masses.withColumn("mass", F.col("mass") / metrics["jumping"])


def _node_weights(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    sum_columns = ("in_weight", "out_weight", "out_edges")
    endpoints = edges.selectExpr(
        "stack(2, target, weight, 0L, 0, source, 0L, weight, 1)"
    ).toDF("node", *sum_columns)
    return (
        endpoints.unionByName(nodes.select("node"), allowMissingColumns=True)
        .groupBy("node")
        .agg(*(zero_if_null(F.sum(name)).alias(name) for name in sum_columns))
    )


def _build_transitions(edges: DataFrame, weights: Lookup, damping: float) -> DataFrame:
    """Compute the probability (`chance`) of each transition from `node` to `target` and assign it a `salt`.

    Every node also gets a zero-probability self-loop that holds its teleport probability
    (`jump_chance`) and salt count (`salts`). This keeps nodes with no incoming edges from being dropped.
    """
    edge_count = max(edges.count(), _EDGE_SALT_BUCKETS)
    num_salts = F.greatest(
        F.ceil(F.col("out_edges") * _EDGE_SALT_BUCKETS / edge_count), F.lit(1)
    ).cast("int")
    edge_transitions = weights.join(
        edges.withColumnRenamed("source", "node"), "node"
    ).select(
        "node",
        F.pmod(F.hash("target"), num_salts).alias("salt"),
        "target",
        (F.col("weight") / F.col("out_weight") * damping).alias("chance"),
    )
    teleport_probability = F.when(F.col("out_weight") > 0, 1 - damping).otherwise(1.0)
    self_loops = weights.table.withColumns(
        {"jump_chance": teleport_probability, "salts": num_salts}
    ).selectExpr(
        "node", "0 AS salt", "node AS target", "0D AS chance", "jump_chance", "salts"
    )
    return edge_transitions.unionByName(self_loops, allowMissingColumns=True)


def _propagate_mass(masses: DataFrame, moves: DataFrame) -> DataFrame:
    """Run one PageRank step, returning each node's updated `mass` and its previous mass as `before`."""
    return (
        moves.join(masses, ["node", "salt"])
        .groupBy(F.col("target").alias("node"))
        .agg(
            F.expr("1 + sum(mass * chance) AS mass"),
            F.expr("max(mass) FILTER (WHERE jump_chance IS NOT NULL) AS before"),
            F.expr("max(jump_chance) AS jump_chance"),
            F.expr("max(salts) AS salts"),
        )
    )


def _checkpoint_masses(masses: DataFrame, path: str) -> tuple[DataFrame, dict]:
    """Checkpoint the masses and collect convergence metrics for the last step."""
    observation = Observation()
    observed = masses.observe(
        observation,
        F.expr("coalesce(max(abs(mass - before)), 0) AS change"),
        F.expr("avg(mass * jump_chance) AS jumping"),
        F.expr("sum(mass) AS total"),
    )
    return write_parquet(observed, path), observation.get
