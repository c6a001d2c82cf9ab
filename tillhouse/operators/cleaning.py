"""Clean raw string rows into typed orders with calendar columns and revenue."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import zero_if_null
from tillhouse.functions.parsing import parse_date, parse_double, parse_int
from tillhouse.operators.ordering import first_per_key
from tillhouse.operators.sieves import Sieve
from tillhouse.schemas import SALES_COLUMNS


def has_positive_amount(amount: str = "sales_amount") -> Column:
    """Return a predicate for amounts above 0. NaN and Infinity pass; the fact table's rules reject them later."""
    return parse_double(amount) > 0


def drop_null_keys(raw: DataFrame, key: str = "order_id") -> DataFrame:
    """Drop rows with a null key. Empty strings and `NA` are treated as valid keys."""
    return raw.filter(F.col(key).isNotNull())


def keep_positive_amounts(raw: DataFrame, amount: str = "sales_amount") -> DataFrame:
    """Drop rows whose amount is null, unparseable, zero or negative."""
    return raw.filter(has_positive_amount(amount))


def filter_usable_rows(raw: DataFrame) -> DataFrame:
    """Keep rows with a non-null order ID and a positive amount."""
    return keep_positive_amounts(drop_null_keys(raw))


def dedup_orders(raw: DataFrame, keys: Sequence[str] = ("order_id",)) -> DataFrame:
    """Deduplicate by key, keeping the first row by source file and then raw values, regardless of partitioning."""
    return first_per_key(
        raw,
        keys,
        [name for name in ("source_file", *SALES_COLUMNS) if name not in keys],
    )


def parse_order_date(rows: DataFrame) -> DataFrame:
    """Parse `order_date` as a date. Unparseable values become null and their rows are kept."""
    return rows.withColumn("order_date", parse_date("order_date"))


def cast_measures(rows: DataFrame) -> DataFrame:
    """Cast `quantity` to integer and `sales_amount` to double. `unit_price` remains a string."""
    return rows.withColumns(
        {
            "quantity": parse_int("quantity"),
            "sales_amount": parse_double("sales_amount"),
        }
    )


def stamp_processed(rows: DataFrame, at: datetime | None = None) -> DataFrame:
    """Add the same `processed_timestamp` to every row, defaulting to the current time."""
    return rows.withColumn("processed_timestamp", F.lit(at or datetime.now(UTC)))


def calendar_parts(rows: DataFrame, day: str = "order_date") -> DataFrame:
    """Add `year`, `month` and `quarter` from a date column. All three are null if the date is null."""
    return rows.withColumns(
        {"year": F.year(day), "month": F.month(day), "quarter": F.quarter(day)}
    )


def derive_revenue(rows: DataFrame, amount: str = "sales_amount") -> DataFrame:
    """Add `revenue`, computed as the numeric column `amount` times the quantity.

    The warehouse defines revenue as sales amount times quantity, even though that amount is normally
    already a line total. Pass a numeric `unit_price` column to get the conventional figure.
    """
    return rows.withColumn("revenue", F.col(amount) * F.col("quantity"))


def cast_and_enrich_orders(rows: DataFrame, at: datetime | None = None) -> DataFrame:
    """Cast raw columns and add the processing timestamp, calendar columns and revenue without a shuffle."""
    return (
        rows.transform(parse_order_date)
        .transform(cast_measures)
        .transform(stamp_processed, at)
        .transform(calendar_parts)
        .transform(derive_revenue)
    )


def sales_etl(raw: DataFrame, at: datetime | None = None) -> DataFrame:
    """Clean and deduplicate a whole batch, returning one processed row per order ID."""
    return cast_and_enrich_orders(dedup_orders(filter_usable_rows(raw)), at)


def clean_each_file(
    raw: DataFrame, at: datetime | None = None, keep_sent: bool = False
) -> DataFrame:
    """Clean each file independently, returning one processed row per file and order ID.

    Only rows that may be duplicates within their file are sorted and shuffled.
    If `keep_sent` is true, each output row retains its raw values in the `sent` struct.
    """
    keys = ("order_id", "source_file")
    possible_duplicates, unique_rows = Sieve.of_repeats(
        drop_null_keys(raw), *keys
    ).split(filter_usable_rows(raw), *keys)
    orders = unique_rows.unionByName(dedup_orders(possible_duplicates, keys))
    if keep_sent:
        orders = orders.withColumn("sent", F.struct(*SALES_COLUMNS))
    return cast_and_enrich_orders(orders, at)


def stage_counts(raw: DataFrame) -> DataFrame:
    """Count the rows kept and dropped by each stage of `sales_etl` in a single scan."""
    per_order = raw.groupBy(
        F.when(has_positive_amount(), F.col("order_id")).alias("usable_id")
    ).agg(F.count("*").alias("rows"), F.count("order_id").alias("keyed_rows"))
    counts = per_order.agg(
        zero_if_null(F.sum("rows")).alias("raw"),
        zero_if_null(F.sum("keyed_rows")).alias("keyed"),
        zero_if_null(
            F.sum(F.when(F.col("usable_id").isNotNull(), F.col("rows")))
        ).alias("positive_amount"),
        F.count("usable_id").alias("deduplicated"),
    )
    stages = [
        F.struct(
            F.lit(stage_number).alias("stage_number"),
            F.lit(stage).alias("stage"),
            F.col(stage).alias("row_count"),
            (F.col(previous_stage) - F.col(stage)).alias("dropped"),
        )
        for stage_number, (previous_stage, stage) in enumerate(
            zip(["raw", *counts.columns], counts.columns), start=1
        )
    ]
    return counts.select(F.inline(F.array(*stages)))
