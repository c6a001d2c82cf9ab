"""Mix sources to target weights using full copies and Pareto order sampling.

A source whose target is 1.7 times its size contributes one full copy plus a sample for the
remainder. Each document has an inclusion probability and is ranked by the ratio of its random odds
to its inclusion odds. The sample takes a fixed number of the lowest ranks (Rosén, "On sampling with
probability proportional to size", 1997), so it has far lower variance than independent draws.

Sampling is defined by a few parameters per source, computed from sizes alone. Applying them
shuffles no text, and ranking a large source is distributed across tasks.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.measures import zero_if_null
from tillhouse.llm.rows import (
    quoted_col,
    pack_rows,
    project,
    text_or_empty,
    unpack_rows,
)
from tillhouse.operators.lookups import Lookup
from tillhouse.operators.ordering import first_per_key, running_sums, with_range_blocks
from tillhouse.runtime.folders import write_parquet
from tillhouse.runtime.workspace import scratch_folder


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return F.regexp_count(text, F.lit(r"\S+")).cast("long")


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    `budget` is the ratio of mix size to corpus size, allocated to sources by weight. Each target
    is capped at `max_copies` times its source's size. The excess is redistributed by weight, and
    is left unused only if every weighted source is capped.

    A document's probability of an extra copy is proportional to its size to the power `length_bias`.
    At 1 the longest documents are always included, which keeps the word count closest to the target.
    At 0 all documents are equally likely. Random draws are derived from the `seed`, id and text, so
    results are deterministic regardless of partitioning.

    A sample has a fixed document count but a variable word count, so `trials` samples are drawn
    from each source and the one closest to the target word count is used.
    """

    budget: float = 1.0
    max_copies: int = 2
    length_bias: float = 1.0
    trials: int = 8
    seed: int = 0
    id_col: str = "doc_id"
    text_col: str = "text"
    source_col: str = "source"

    def __post_init__(self):
        if (
            min(self.budget, self.length_bias) < 0
            or min(self.max_copies, self.trials) < 1
        ):
            raise ValueError(
                "budget and length_bias must not be negative, and max_copies and trials must be positive"
            )


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Add `size` (in words), `source_size`, `target`, `copies` and `taken` (words contributed) to each row.

    `weights` has the columns `source` and `weight`. Null is a valid source, and a source without a
    positive weight contributes nothing. Null and empty texts have size 0, and long texts are counted
    in full. Ids may be null. Duplicate rows are counted separately but sampled together, as are tied
    ranks. Empty input gives empty output. The five outputs overwrite input columns of the same name.
    """
    outputs = {
        name: F.col(name) for name in ("size", "source_size", "target", "copies")
    }
    return unpack_rows(
        _with_copies(docs, weights, config),
        outputs | {"taken": F.col("size") * F.col("copies")},
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return each row unchanged, replicated by the number of `copies` that `plan_mix` assigns it."""
    copies = F.explode(F.array_repeat(F.lit(True), F.col("copies")))
    return unpack_rows(_with_copies(docs, weights, config).select("row", copies))


def _with_copies(docs: DataFrame, weights: DataFrame, config: MixConfig) -> DataFrame:
    text = text_or_empty(config.text_col)
    doc_hash = F.xxhash64(F.lit(config.seed), quoted_col(config.id_col), text)
    rows = pack_rows(
        docs,
        source=_null_safe_key(quoted_col(config.source_col)),
        size=word_count(text),
        identity=doc_hash,
    )
    size_weight = F.pow("size", config.length_bias)
    inclusion_prob = F.col("scale") * size_weight
    uniform_draw = (
        F.shiftrightunsigned(F.xxhash64("identity", "trial"), 12) + 0.5
    ) / 2.0**52
    rank = F.when(
        (inclusion_prob > 0) & (inclusion_prob < 1),
        _odds(uniform_draw) / _odds(inclusion_prob),
    )

    with scratch_folder(docs.sparkSession, "mix") as scratch_dir:
        sizes = write_parquet(rows.drop("row"), f"{scratch_dir}/sizes")
        size_counts = (
            sizes.groupBy("source", "size")
            .count()
            .withColumn("words", F.col("size") * F.col("count"))
        )
        targets = _compute_source_targets(
            size_counts, weights, config.budget, config.max_copies
        )
        sampling_params = Lookup.store(
            _compute_sampling_params(size_counts, targets, size_weight),
            f"{scratch_dir}/designs",
        )
        trials = sampling_params.join(sizes, "source").withColumn(
            "trial", F.explode(F.lit(list(range(config.trials))))
        )
        ranked = trials.withColumn("rank", rank).filter("rank IS NOT NULL")
        sampling_plan = Lookup.store(
            sampling_params.table.join(_select_best_samples(ranked), "source", "left")
        )

    extra_copy = F.when(
        (inclusion_prob >= 1) | (rank <= F.col("last_rank")), 1
    ).otherwise(0)
    return sampling_plan.join(rows, "source").withColumn(
        "copies", F.col("whole_copies") + extra_copy
    )


def _compute_source_targets(
    size_counts: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Compute each source's `source_size`, `target` and `whole_copies`. Windows run over one row per source.

    Uses water-filling: each target is the smaller of its cap and `level * weight`. Treating the first
    sources to reach their caps as saturated, the level at which the rest exhaust the budget is a
    lower bound on the true level, and equals it for the correct number of saturated sources.
    """
    source_weights = project(
        weights,
        source=_null_safe_key(F.col("source")),
        weight=F.col("weight").cast("double"),
    )
    source_weights = (
        source_weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").alias("weight"))
    )
    sources = (
        size_counts.groupBy("source")
        .agg(F.sum("words").alias("source_size"))
        .join(source_weights, "source", "left")
    )
    cap = F.when(F.col("weight") > 0, F.col("source_size") * max_copies).otherwise(0)
    global_window = Window.partitionBy()
    saturation_window = global_window.orderBy(cap / F.col("weight"), "source")
    saturated_words = zero_if_null(
        F.sum(cap).over(saturation_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    remaining_weight = F.sum("weight").over(
        global_window.orderBy(F.desc(cap / F.col("weight")), F.desc("source"))
    )
    return (
        sources.withColumn(
            "level",
            (F.sum("source_size").over(global_window) * float(budget) - saturated_words)
            / remaining_weight,
        )
        .withColumn(
            "target", F.least(cap, F.max("level").over(global_window) * F.col("weight"))
        )
        .withColumn(
            "whole_copies",
            zero_if_null(F.floor(F.try_divide("target", "source_size"))).cast("int"),
        )
        .drop("weight", "level")
    )


def _compute_sampling_params(
    size_counts: DataFrame, targets: DataFrame, size_weight: Column
) -> DataFrame:
    """Add each source's inclusion probability `scale` and the resulting `sample_size` and `sample_words`.

    The inclusion probability is `scale * size_weight`, capped at 1. The scale at which the expected
    word count meets the target is solved like the level in `_compute_source_targets`, with the
    longest documents saturating first. Windows run over one row per distinct size.
    """
    source_window = Window.partitionBy("source")
    running_window = source_window.orderBy("size")
    remaining_words = F.col("target") - F.col("whole_copies") * F.col("source_size")
    longer_doc_words = F.col("source_size") - F.sum("words").over(running_window)
    inclusion_prob = F.col("scale") * size_weight
    return (
        size_counts.join(targets, "source")
        .withColumn(
            "scale",
            F.try_divide(
                remaining_words - longer_doc_words,
                F.sum(F.col("words") * size_weight).over(running_window),
            ),
        )
        .withColumn("scale", zero_if_null(F.max("scale").over(source_window)))
        .groupBy(*targets.columns, "scale")
        .agg(
            F.round(F.sum(F.when(inclusion_prob < 1, inclusion_prob * F.col("count"))))
            .cast("long")
            .alias("sample_size"),
            F.round(
                F.sum(F.when(inclusion_prob < 1, inclusion_prob * F.col("words"))), 3
            ).alias("sample_words"),
        )
    )


def _select_best_samples(ranked: DataFrame) -> DataFrame:
    """Return each source's `trial` closest to the target word count, and its rank cutoff (`last_rank`)."""
    sample_keys = ["source", "trial"]
    blocks = with_range_blocks(
        ranked.select(*sample_keys, "rank", "size", "sample_size", "sample_words"),
        [*sample_keys, "rank"],
    )
    running_totals = running_sums(
        blocks, sample_keys, ["rank"], {"rows": F.lit(1), "words": F.col("size")}
    )
    abs_error = F.expr("abs(running_words - sample_words)")
    best_trials = first_per_key(
        running_totals.filter("running_rows = sample_size"),
        ["source"],
        [abs_error, "trial"],
    )
    return best_trials.selectExpr(*sample_keys, "rank AS last_rank")


def _null_safe_key(source: Column) -> Column:
    """Wrap the join key in a struct so that nulls compare equal."""
    return F.struct(source.alias("name"))


def _odds(probability: Column) -> Column:
    return probability / (1 - probability)
