"""Queries that apply each corpus operator to a full dataset table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import recipe
from tillhouse.llm.exact_dedup import exact_duplicates
from tillhouse.llm.html_extraction import extract_main_text
from tillhouse.llm.line_dedup import remove_repeated_lines
from tillhouse.llm.mixing import plan_mix
from tillhouse.llm.neighbours import build_index, nearest_neighbours
from tillhouse.llm.quality import score_quality
from tillhouse.llm.recipe import read_corpus_table
from tillhouse.llm.rows import text_or_empty
from tillhouse.llm.sharding import assign_shards
from tillhouse.llm.simhash import find_near_duplicates


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, across eight shards whose row counts differ by at most one."""
    text = text_or_empty("text")
    return assign_shards(read_corpus_table(spark, data_dir), shards=8).select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained without the held-out labels."""
    docs = read_corpus_table(spark, data_dir)
    scored = score_quality(
        docs.select("doc_id", "text"), recipe.train_quality_model(docs, data_dir)
    )
    return scored.select(
        "doc_id", recipe.is_held_out().alias("held_out"), "score", "predicted"
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicate three-line windows removed, plus removal counts."""
    deduplicated = remove_repeated_lines(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id",
        "n_lines",
        "removed_lines",
        F.size("removed_spans").alias("removed_spans"),
        "text",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    length = F.length("text").cast("long").alias("n_chars")
    return texts.select("page_id", "url", "text", length, "partner_url", "shared_lines")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    return recipe.tokenize_round_trip(
        read_corpus_table(spark, data_dir), keep_ids=False
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contribution to a mix 1.5 times the size of the corpus."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text", "source")
    mix_plan = plan_mix(docs, recipe.source_weights(docs), recipe.MIX)
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    grouped = find_near_duplicates(
        read_corpus_table(spark, data_dir), **recipe.NEAR_DUPLICATES
    )
    return grouped.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether deduplication retains it."""
    return exact_duplicates(read_corpus_table(spark, data_dir)).withColumnRenamed(
        "digest", "text_sha256"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the five nearest neighbours of each one whose id is a multiple of 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        build_index(vectors), vectors.filter("vec_id % 50 = 0"), k=5
    )
