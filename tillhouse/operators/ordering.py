"""Window operations that stay parallel when group sizes are skewed.

A plain window sends a whole group to one task. These operators split each group into consecutive
blocks, process the blocks in parallel, and pass only a small summary from one block to the next.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.runtime.workspace import materialize


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row per key. Columns given by name sort ascending with nulls last.

    Spark also applies the rank filter before the shuffle, so a hot key shuffles only one row per task.
    """
    sort_columns = [
        F.asc_nulls_last(column) if isinstance(column, str) else column
        for column in order
    ]
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*sort_columns))
    return rows.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def with_range_blocks(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition the rows evenly by `order` and add the partition ID as `block`.

    The range boundaries are sampled, so the result is materialized to give all consumers the same blocks.
    """
    return materialize(
        rows.repartitionByRange(*order).withColumn("block", F.spark_partition_id()),
        "blocks",
    )


def running_sums(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add the inclusive cumulative sum `running_<name>` and the group total `whole_<name>` for each value.

    `rows` must have a `block` column that is non-decreasing along `order`, and no nulls in `by`.
    """
    group_window = Window.partitionBy(*by)
    offset_window = group_window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        rows.groupBy(*by, "block")
        .agg(*(F.sum(value).alias(name) for name, value in values.items()))
        .select(
            *by,
            "block",
            *(
                F.sum(name).over(offset_window).alias(f"running_{name}")
                for name in values
            ),
            *(F.sum(name).over(group_window).alias(f"whole_{name}") for name in values),
        )
    )
    running_window = (
        Window.partitionBy(*by, "block")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sums = {
        f"running_{name}": F.coalesce(f"running_{name}", F.lit(0))
        + F.sum(value).over(running_window)
        for name, value in values.items()
    }
    return rows.join(offsets, [*by, "block"]).withColumns(sums).drop("block")


def value_positions(rows: DataFrame, by: Sequence[str], value_column: str) -> DataFrame:
    """Return the range of ascending sort positions of each distinct numeric value in a group.

    The 1-based `first_position` and `last_position`, together with `group_rows`, are enough to
    compute an exact median or quantile. Equal values are counted before any shuffle. Blocks are
    log-scaled, each spanning about a tenth of its values' magnitude.
    """
    numeric_value = F.col(value_column).cast("double")
    block = F.floor(F.signum(numeric_value) * F.log1p(F.abs(numeric_value)) * 10)
    histogram = rows.groupBy(*by, value_column).count().withColumn("block", block)
    return running_sums(histogram, by, [value_column], {"rows": F.col("count")}).select(
        *by,
        value_column,
        (F.col("running_rows") - F.col("count") + 1).alias("first_position"),
        F.col("running_rows").alias("last_position"),
        F.col("whole_rows").alias("group_rows"),
    )


def with_lookback_columns(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    reach: int,
    columns: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    """Add window `columns` that look back at most `reach` rows within each group.

    The last `reach` rows of each block are copied to the following blocks as overlap, and the copies
    are dropped once the columns are computed. `by` and `order` together must uniquely identify a row.
    """
    blocks = with_range_blocks(rows, [*by, *order])
    reverse_window = Window.partitionBy("block").orderBy(
        *(F.desc(name) for name in (*by, *order))
    )
    overlap_rows = (
        blocks.withColumn("_rank", F.row_number().over(reverse_window))
        .filter(F.col("_rank") <= reach)
        .withColumn(
            "block", F.explode(F.sequence(F.col("block") + 1, F.col("block") + reach))
        )
    )
    return (
        blocks.unionByName(overlap_rows, allowMissingColumns=True)
        .withColumns(dict(columns(Window.partitionBy(*by, "block").orderBy(*order))))
        .filter("_rank IS NULL")
        .drop("block", "_rank")
    )
