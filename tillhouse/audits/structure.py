"""Validate the encoding and header of uploaded CSV files before loading any rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.keys import RAW_ZONE
from tillhouse.functions.records import CSV_FIELD, csv_fields
from tillhouse.operators.lookups import Lookup
from tillhouse.runtime.workspace import materialize
from tillhouse.schemas import SALES_COLUMNS

_FIRST_RECORD_PATTERN = (
    rf"\A\x{{FEFF}}?+(?:\r?\n)*+((?:{CSV_FIELD})(?:,(?:{CSV_FIELD}))*+)"
)


def file_structure_check(objects: DataFrame) -> DataFrame:
    """Classify each raw CSV object by header and encoding, and map duplicate files to their original.

    File contents are read once and reduced to a SHA-256 digest before any shuffle.
    """
    key = F.col("object_key")
    header = F.col("header")
    expected_header = F.lit(list(SALES_COLUMNS))
    text = F.col("content").cast("string")
    missing_columns = F.array_except(expected_header, header)
    unknown_columns = F.filter(header, lambda name: ~name.isin(*SALES_COLUMNS))
    structure = (
        F.when(F.size(header) == 0, "empty")
        .when(~F.col("is_utf8"), "not_utf8")
        .when(~F.array_contains(header, "order_id"), "no_key")
        .when(F.size(missing_columns) + F.size(unknown_columns) > 0, "drifted")
        .when(header != expected_header, "reordered")
        .otherwise("ok")
    )
    files = (
        objects.filter(key.startswith(RAW_ZONE) & key.endswith(".csv"))
        .select(
            key,
            F.sha2("content", 256).alias("digest"),
            F.is_valid_utf8(text).alias("is_utf8"),
            F.regexp_extract(text, _FIRST_RECORD_PATTERN, 1).alias("first_record"),
        )
        .withColumn("header", csv_fields(F.col("first_record")))
        .select(
            key,
            "digest",
            structure.alias("structure"),
            F.array_join(missing_columns, ",").alias("missing_columns"),
            F.array_join(unknown_columns, ",").alias("unknown_columns"),
        )
    )
    files = materialize(files, "file_structures")
    duplicates = (
        files.groupBy("digest")
        .agg(F.min(key).alias("original"), F.count("*").alias("files"))
        .filter("files > 1")
    )
    return (
        Lookup.store(duplicates.drop("files"))
        .join(files, "digest", "left")
        .withColumn("copy_of", F.nullif("original", key))
        .drop("digest", "original")
    )
