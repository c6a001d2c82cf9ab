"""Catalog helpers for external Parquet tables with a single partition column. None of them deletes files."""

from collections.abc import Sequence

from pyspark.sql import DataFrameWriter, SparkSession

from tillhouse.runtime.folders import make_folder
from tillhouse.runtime.workspace import unique_name


def create_table(
    spark: SparkSession, table: str, columns: str, layout: str, location: str
) -> None:
    make_folder(spark, location)
    statement = f"CREATE TABLE IF NOT EXISTS IDENTIFIER(?) ({columns}) USING parquet {layout} LOCATION ?"
    spark.sql(statement, [table, location])


def describe(spark: SparkSession, table: str, **partition_spec: str) -> dict[str, str]:
    """Return the catalog metadata for the table or one of its partitions."""
    rows = spark.sql(
        f"DESCRIBE EXTENDED IDENTIFIER(?) {_partition_clause(partition_spec)}",
        [table, *partition_spec.values()],
    ).collect()
    return {row[0]: row[1] for row in reversed(rows)}


def partitions(spark: SparkSession, table: str, **partition_spec: str) -> set[str]:
    """Return the table's partition values, optionally filtered by a partition spec."""
    rows = spark.sql(
        f"SHOW PARTITIONS IDENTIFIER(?) {_partition_clause(partition_spec)}",
        [table, *partition_spec.values()],
    ).collect()
    return {row[0].partition("=")[2] for row in rows}


def add_partition(spark: SparkSession, table: str, column: str, value: str) -> None:
    spark.sql(
        f"ALTER TABLE IDENTIFIER(?) ADD IF NOT EXISTS PARTITION ({column} = ?)",
        [table, value],
    )


def drop_partitions(
    spark: SparkSession, table: str, column: str, values: Sequence[str]
) -> None:
    if values:
        partition_clauses = ", ".join([f"PARTITION ({column} = ?)"] * len(values))
        spark.sql(
            f"ALTER TABLE IDENTIFIER(?) DROP IF EXISTS {partition_clauses}",
            [table, *values],
        )


def write_bucketed(
    spark: SparkSession, writer: DataFrameWriter, path: str, beside: str
) -> None:
    """Write bucketed files via a temporary table named after `beside`, since Spark only buckets catalog tables."""
    temp_table = unique_name(beside)
    writer.mode("overwrite").option("path", path).saveAsTable(temp_table, "parquet")
    spark.sql("DROP TABLE IDENTIFIER(?)", [temp_table])


def _partition_clause(partition_spec: dict[str, str]) -> str:
    return "".join(f"PARTITION ({column} = ?)" for column in partition_spec)
