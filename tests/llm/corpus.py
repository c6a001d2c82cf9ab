"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
from pyarrow import parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally, plus two that need escaping in any query.
CONFLICTING_COLUMN_NAMES = (
    "row key id position ticket seat lines spans content digest salt fingerprint keeper draw rank scale block count "
    "order range host vector length node file passage Shard score size copies token_ids _rank _salt a.b `"
).split()


def prose(seed: int, words: int = 120) -> str:
    """Generate text from random pseudo-words, with a few sentences per line."""
    rng = random.Random(seed)
    syllables = "ba ker lo min tu sha ver on dri el".split()
    separators = rng.choices([" ", ", ", ". ", ".\n"], [20, 1, 2, 1], k=words)
    return "".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) + sep for sep in separators
    ).rstrip()


LONG_TEXT = prose(0, 200_000)
# Covers null, empty, blank and very long texts; null and duplicate ids; a duplicate row; and duplicate texts.
EDGE_CASE_ROWS = [
    (1, None, "web"),
    (2, "", "web"),
    (3, " \n\t", None),
    (4, LONG_TEXT, "books"),
    (5, prose(5), "web"),
    (5, prose(5), "web"),
    (5, prose(6), None),
    (None, prose(5), "books"),
    (None, prose(7), "web"),
    (-8, "É \U0001f600 \x00 <|endoftext|>\r\n", "web"),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text, source) tuples."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def make_numbered_documents(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    """Build single-source documents from the texts, with sequential ids starting at 0."""
    return documents(
        spark, ((doc_id, text, "web") for doc_id, text in enumerate(texts))
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a map column, which Spark cannot hash or sort, for each name in `CONFLICTING_COLUMN_NAMES`."""
    return df.select(
        "*",
        *(
            F.create_map(F.lit(1), F.lit(name)).alias(name)
            for name in CONFLICTING_COLUMN_NAMES
        ),
    )


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


def read_sample_table(sample_dir: str, table_name: str = "documents") -> pa.Table:
    return parquet.read_table(Path(sample_dir, f"{table_name}.parquet"))
