"""Document quality classifier using boosted trees over full-text statistics.

The model is trained on a bounded sample of the labelled documents. Scoring is one pass without a shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.boosting import Forest, fit_forest
from tillhouse.llm.rows import (
    quoted_col,
    pack_rows,
    project,
    text_or_empty,
    unpack_rows,
    iter_utf8_bytes,
)
from tillhouse.llm.text_statistics import STATISTICS, text_statistics
from tillhouse.runtime.folders import literal, write_parquet
from tillhouse.runtime.workspace import scratch_folder


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> Forest:
    """Train a binary classifier on at most `max_examples` documents, sampled by id hash.

    Only the sampled documents' features are collected to the driver. Null ids, labels other than
    0 or 1, and ids with conflicting labels are ignored, and duplicate ids count once. With no
    training examples, the model scores every text 0.5.
    """
    texts = project(docs, id=quoted_col(id_col), text=text_or_empty(text_col))
    valid_labels = (
        project(
            labels, id=quoted_col(id_col), label=quoted_col(label_col).cast("double")
        )
        .filter("label IN (0, 1)")
        .groupBy("id")
        .agg(F.avg("label").alias("label"))
        .filter("label IN (0, 1)")
        .join(texts.select("id").distinct(), "id")
    )
    with scratch_folder(docs.sparkSession, "labels") as scratch_dir:
        examples = (
            texts.join(
                F.broadcast(
                    _sample_by_hash(
                        write_parquet(valid_labels, scratch_dir), max_examples
                    )
                ),
                "id",
            )
            .select(
                "id",
                "label",
                F.arrow_udf(_compute_features_arrow, "array<double>")("text").alias(
                    "statistics"
                ),
            )
            .groupBy("id", "label")
            .agg(F.min("statistics").alias("statistics"))
            .toArrow()
            .sort_by("id")
        )
    features = (
        examples["statistics"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(STATISTICS))
    )
    return fit_forest(features, examples["label"].to_numpy())


def save_quality_model(spark: SparkSession, model: Forest, path: str) -> None:
    """Save the model and its feature names as a single Parquet row. The path must not already exist."""
    columns = {
        name: [np.asarray(values).tolist()] for name, values in vars(model).items()
    }
    write_parquet(
        spark.createDataFrame(
            pa.table(columns | {"statistics": [list(STATISTICS)]})
        ).coalesce(1),
        path,
    )


def load_quality_model(spark: SparkSession, path: str) -> Forest:
    """Load a model saved by `save_quality_model`. Raise `ValueError` if it was trained on different features."""
    model_row = spark.read.parquet(literal(path)).first()
    if model_row.statistics != list(STATISTICS):
        raise ValueError(
            f"the model at {path} was fitted on other statistics and must be fitted again"
        )
    return Forest(
        model_row.prior,
        *map(np.array, (model_row.features, model_row.thresholds, model_row.leaves)),
    )


def quality_score(model: Forest, text_col: str = "text") -> Column:
    """Return the predicted probability of label 1. The score depends only on the text."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(_compute_features(texts)))

    return score(text_or_empty(text_col))


def score_quality(
    docs: DataFrame, model: Forest, threshold: float = 0.5, text_col: str = "text"
) -> DataFrame:
    """Add the columns `score` and `predicted` (1 if `score >= threshold`, otherwise 0).

    Each row is scored on its full text, so duplicate rows get the same score. Null, empty and blank
    texts all score the same. Empty input gives empty output. Input columns with those names are overwritten.
    """
    scored = pack_rows(docs, score=quality_score(model, text_col))
    return unpack_rows(
        scored,
        {
            "score": F.col("score"),
            "predicted": (F.col("score") >= threshold).cast("int"),
        },
    )


def drop_low_quality(
    docs: DataFrame, model: Forest, threshold: float = 0.5, text_col: str = "text"
) -> DataFrame:
    """Filter to the rows for which `score_quality` predicts 1, leaving them unchanged."""
    return docs.filter(quality_score(model, text_col) >= threshold)


def _sample_by_hash(df: DataFrame, size: int) -> DataFrame:
    """Return up to `size` rows with the smallest id hashes. A loose pre-filter keeps most other rows out of the sort."""
    uniform_draw = F.xxhash64("id") / 2.0**64 + 0.5
    return (
        df.filter(uniform_draw * df.count() <= 2 * size + 100)
        .orderBy(uniform_draw, "id")
        .limit(size)
    )


def _compute_features(texts: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(text_statistics, iter_utf8_bytes(texts)),
        (np.float64, len(STATISTICS)),
        len(texts),
    )


def _compute_features_arrow(texts: pa.Array) -> pa.Array:
    return pa.array(list(_compute_features(texts)), pa.list_(pa.float64()))
