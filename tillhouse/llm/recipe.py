"""Corpus preparation settings shared by the queries and the pipeline."""

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.datasets.tables import table_path
from tillhouse.llm.boosting import Forest
from tillhouse.llm.bpe import decode_tokens, encode_texts
from tillhouse.llm.mixing import MixConfig
from tillhouse.llm.quality import fit_quality_model

NEAR_DUPLICATES = {"shingle_words": 3, "max_distance": 3}
MIX = MixConfig(budget=1.5, max_copies=2)

_SOURCE_WEIGHT_CYCLE = (3, 1, 2)
_TOKENIZER_FILE = "byte_bpe_50k.json"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def is_held_out() -> Column:
    """Return whether a document is in the one-third holdout split used to evaluate the classifier."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def train_quality_model(docs: DataFrame, data_dir: str) -> Forest:
    """Train the quality classifier on the dataset's labels, excluding the holdout split."""
    return fit_quality_model(
        docs,
        read_corpus_table(docs.sparkSession, data_dir, "labels").filter(~is_held_out()),
    )


def source_weights(docs: DataFrame) -> DataFrame:
    """Assign the repeating weights 3, 1, 2 to sources sorted by name, nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.array(*map(F.lit, _SOURCE_WEIGHT_CYCLE))[
        source_index % len(_SOURCE_WEIGHT_CYCLE)
    ]
    return docs.select("source").distinct().withColumn("weight", weight)


def tokenizer_path(folder: str | None = None) -> str:
    """Return the vocabulary file's path in `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], _TOKENIZER_FILE)


def tokenize_round_trip(docs: DataFrame, keep_ids: bool) -> DataFrame:
    """Encode and decode each text, returning `doc_id`, `n_tokens`, digests of both results and optionally `token_ids`."""
    ids_as_text = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    encoded = encode_texts(docs, tokenizer_path()).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids_as_text, 256).alias("ids_sha256"),
        F.col("token_ids").alias("to_decode"),
        *(extra_cols := ["token_ids"] if keep_ids else []),
    )
    decoded = decode_tokens(encoded, tokenizer_path(), "to_decode")
    return decoded.select(
        "doc_id",
        "n_tokens",
        "ids_sha256",
        F.sha2("text", 256).alias("decoded_sha256"),
        *extra_cols,
    )
