"""Turn raw documents into training tokens: filter, deduplicate, mix and encode.

Each stage consumes the full output of the previous one. The first four return rows unmodified,
including any extra columns. Null and empty texts are treated as the same empty text, long texts are
never truncated, and empty input produces empty output. See each operator's docstring for details.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm import recipe
from tillhouse.llm.exact_dedup import drop_exact_duplicates
from tillhouse.llm.mixing import mix_sources
from tillhouse.llm.quality import drop_low_quality
from tillhouse.llm.simhash import drop_near_duplicates
from tillhouse.runtime.workspace import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on the dataset's labels. Identical texts get the same result."""
    return drop_low_quality(docs, recipe.train_quality_model(docs, sf_dir))


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, including fully identical rows, keeping the row with the largest id (nulls last)."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each connected component of similar fingerprints."""
    return drop_near_duplicates(docs, **recipe.NEAR_DUPLICATES)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including null, toward its target weight. Rows appear 0-2 times and keep their id."""
    return mix_sources(docs, recipe.source_weights(docs), recipe.MIX)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ids for every row, including duplicates, with digests of the ids and the decoded text."""
    return recipe.tokenize_round_trip(docs, keep_ids=True)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", keep_one_exact_copy),
    ("simhash_near_dedup", keep_one_near_copy),
    ("mix_sources", mix_to_weights),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, materializing each stage's output in the shared directory."""
    docs = recipe.read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
