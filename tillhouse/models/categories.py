"""Predict a product's category from the words in its name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.ordering import first_per_key
from tillhouse.runtime.workspace import materialize


def category_imputation(
    fact_df: DataFrame, held_out: Column | None = None
) -> DataFrame:
    """Return a `predicted_category` for every product id and name, with labelled and unlabelled row counts.

    Products for which `held_out` is true are scored but excluded from training, so they can be
    used to measure accuracy. The model is a decision list: each name gets the category of its most
    reliable word, falling back to the most frequent category if none of its words are known.
    """
    labels_df = (
        fact_df.filter("product_name IS NOT NULL")
        .groupBy("product_id", "product_name", "category")
        .count()
    )
    labels_df = materialize(
        labels_df.withColumn(
            "held_out", F.lit(False) if held_out is None else held_out
        ),
        "labels",
    )
    train_df = labels_df.filter("NOT held_out AND category IS NOT NULL")
    category_counts_df = train_df.groupBy("category").agg(F.sum("count").alias("rows"))
    most_frequent = category_counts_df.orderBy(F.desc("rows"), "category").first()

    matched_rules_df = (
        labels_df.select("product_name")
        .distinct()
        .withColumn("word", _explode_name_tokens())
        .join(_fit_word_rules(train_df), "word")
    )
    predictions_df = first_per_key(
        matched_rules_df, ["product_name"], [F.desc("reliability"), "category"]
    )
    return (
        labels_df.groupBy("product_id", "product_name", "held_out")
        .agg(
            F.expr("sum(if(category IS NULL, 0, count)) AS labelled_rows"),
            F.expr("sum(if(category IS NULL, count, 0)) AS unlabelled_rows"),
        )
        .join(predictions_df, "product_name", "left")
        .select(
            "product_id",
            "product_name",
            "labelled_rows",
            "unlabelled_rows",
            "held_out",
            F.coalesce(
                "category", F.lit(most_frequent and most_frequent.category)
            ).alias("predicted_category"),
        )
    )


def _explode_name_tokens() -> Column:
    return F.explode(
        F.array_distinct(
            F.regexp_extract_all(
                F.lower("product_name"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
            )
        )
    )


def _fit_word_rules(train_df: DataFrame) -> DataFrame:
    """Return each word's most likely category and the smoothed fraction of its products in that category.

    Each product counts once, under its most frequent category, so best sellers and noisy labels
    do not outweigh the rest of the catalogue.
    """
    products_df = first_per_key(
        train_df, ["product_id", "product_name"], [F.desc("count"), "category"]
    )
    return (
        products_df.withColumn("word", _explode_name_tokens())
        .groupBy("word", "category")
        .agg(F.count_distinct("product_id").alias("votes"))
        .groupBy("word")
        .agg(
            F.max(F.struct("votes", "category")).alias("winner"),
            F.sum("votes").alias("all_votes"),
        )
        .selectExpr(
            "word", "winner.category", "winner.votes / (all_votes + 1) AS reliability"
        )
    )
