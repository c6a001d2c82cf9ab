"""Exact deduplication, using a three-stage salted aggregation to avoid skew from heavily duplicated texts.

Spark first runs a partial aggregation within each task. The partial results are aggregated by
digest and salt, and the per-salt results are then aggregated by digest. The full text is part of
the grouping key at every stage, so a hash collision can never merge different texts.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.rows import (
    quoted_col,
    pack_rows,
    project,
    text_or_empty,
    unpack_rows,
)
from tillhouse.operators.lookups import Lookup
from tillhouse.runtime.workspace import materialize

Digest = Callable[[Column], Column]


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def exact_duplicates(
    docs: DataFrame,
    salts: int = 256,
    digest: Digest = sha256,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `digest` for each document.

    The largest id in each duplicate group is kept, with null ids ranked lowest. Texts of any length
    are compared exactly, and null text is treated as empty. Rows with the same id and text are
    returned as one document, but each counts towards `group_size`. Empty input produces empty
    output, and other columns are ignored.
    """
    texts = project(
        docs,
        doc_id=quoted_col(id_col),
        content=text_or_empty(text_col),
        digest=digest(text_or_empty(text_col)),
    )
    members = texts.withColumnRenamed("doc_id", "keep_id").withColumn(
        "group_size", F.lit(1)
    )
    groups = _salted_aggregate(
        members, salts, keep_id=F.max("keep_id"), group_size=F.sum("group_size")
    )
    # Join on the digest alone, adding the full text to the join key only if there is a hash collision.
    materialized_groups = materialize(groups.drop("content"), "groups")
    join_keys = ["digest"]
    if not materialized_groups.groupBy("digest").count().filter("count > 1").isEmpty():
        materialized_groups = materialize(groups, "groups")
        join_keys = ["digest", "content"]
    doc_keys = materialize(texts.select("doc_id", *join_keys).distinct(), "digests")
    keep_id = F.coalesce("keep_id", "doc_id")
    return project(
        Lookup.of(materialized_groups.filter("group_size > 1")).join(
            doc_keys, join_keys, "left"
        ),
        doc_id=F.col("doc_id"),
        keep_id=keep_id,
        group_size=F.coalesce("group_size", F.lit(1)),
        kept=keep_id.eqNullSafe(F.col("doc_id")),
        digest=F.col("digest"),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    salts: int = 256,
    digest: Digest = sha256,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate by text, returning the full, unmodified row of each document that `exact_duplicates` keeps.

    Ties on id are broken by casting the remaining values to a string and keeping the greatest.
    """
    # Shuffle the text only once, as the grouping key. The packed row records only whether it was null.
    text_placeholder = F.when(F.col("row")[text_col].isNotNull(), "")
    packed = pack_rows(
        docs, content=text_or_empty(text_col), digest=digest(text_or_empty(text_col))
    )
    packed = packed.withColumn(
        "row", F.col("row").withField(f"`{text_col}`", text_placeholder)
    )
    sort_key = F.struct(F.col("row")[id_col], F.col("row").cast("string"))
    deduplicated = _salted_aggregate(packed, salts, row=F.max_by("row", sort_key))
    return unpack_rows(
        deduplicated, {text_col: F.concat(F.col("row")[text_col], "content")}
    )


def _salted_aggregate(df: DataFrame, salts: int, **agg_exprs: Column) -> DataFrame:
    """Aggregate by `content`. Each salt first reduces the partial results from 1/`salts` of the tasks to one row."""
    aggregates = [expr.alias(name) for name, expr in agg_exprs.items()]
    salted = df.withColumn("salt", F.spark_partition_id() % salts)
    partial_aggregates = salted.groupBy("digest", "content", "salt").agg(*aggregates)
    return partial_aggregates.groupBy("digest", "content").agg(*aggregates)
