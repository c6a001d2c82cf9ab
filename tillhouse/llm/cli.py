"""Corpus preparation CLI. Each command reads a Parquet table and writes to a new output directory."""

import argparse
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.bpe import decode_tokens, encode_texts
from tillhouse.llm.exact_dedup import drop_exact_duplicates
from tillhouse.llm.html_extraction import extract_main_text
from tillhouse.llm.licenses import scan_licenses
from tillhouse.llm.line_dedup import remove_repeated_lines
from tillhouse.llm.mixing import MixConfig, mix_sources
from tillhouse.llm.neighbours import build_index, nearest_neighbours, open_index
from tillhouse.llm.quality import (
    drop_low_quality,
    fit_quality_model,
    load_quality_model,
    save_quality_model,
)
from tillhouse.llm.sharding import assign_shards, write_shards
from tillhouse.llm.simhash import drop_near_duplicates
from tillhouse.runtime.folders import exists, literal
from tillhouse.runtime.session import session_builder
from tillhouse.runtime.workspace import clear_workspace

# A step returns the DataFrame to write, or None if it writes its own output.
Step = Callable[[DataFrame, Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    spark = session_builder(f"corpus {options.command}").getOrCreate()
    try:
        run(spark, options)
    finally:
        clear_workspace(spark)


def run(spark: SparkSession, options: Namespace) -> None:
    """Run a parsed command, failing fast if the output path already exists."""
    if exists(spark, options.output):
        raise FileExistsError(f"{options.output} exists already")
    result = options.step(_read_parquet(spark, options.input), options)
    if result is not None:
        result.write.parquet(options.output)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m tillhouse.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, step: Step) -> Callable[..., argparse.Action]:
        subparser = subparsers.add_parser(
            name, help=step.__doc__, description=step.__doc__
        )
        subparser.add_argument("input", help="the Parquet table to read")
        subparser.add_argument("output", help="the new folder to write")
        subparser.set_defaults(step=step)
        return subparser.add_argument

    add_command("extract", _extract)
    add_option = add_command("fit", _fit)
    add_option(
        "--labels", required=True, help="a table of doc_id and quality, which is 0 or 1"
    )
    add_option("--max-examples", type=int, default=50_000)
    add_option = add_command("filter", _filter)
    add_option("--model", required=True, help="the output of fit")
    add_option("--threshold", type=float, default=0.5)
    add_command("dedup", _dedup)
    add_option = add_command("near-dedup", _near_dedup)
    add_option("--shingle-words", type=int, default=3)
    add_option("--max-distance", type=int, default=3, help="in bits")
    add_option = add_command("line-dedup", _line_dedup)
    add_option("--window", type=int, default=3, help="in lines")
    add_option = add_command("licenses", _licenses)
    add_option("--min-similarity", type=float, default=0.7)
    add_option = add_command("mix", _mix)
    add_option(
        "--weight",
        type=_parse_weight,
        action="append",
        required=True,
        metavar="SOURCE=WEIGHT",
    )
    add_option(
        "--budget",
        type=float,
        default=MixConfig.budget,
        help="the words of the mix over those of the input",
    )
    add_option("--max-copies", type=int, default=MixConfig.max_copies)
    add_option("--seed", type=int, default=MixConfig.seed)
    for add_option in (add_command("encode", _encode), add_command("decode", _decode)):
        add_option("--tokenizer", required=True, help="a byte-level BPE tokenizer.json")
    add_option = add_command("shard", _shard)
    add_option("--shards", type=int, required=True)
    add_option(
        "--slack", type=float, default=0.0, help="spare room, as a share of the rows"
    )
    add_command("index", _index)
    add_option = add_command("search", _search)
    add_option("--index", required=True, help="the output of index")
    add_option("-k", type=int, default=5)
    return parser


def _extract(pages: DataFrame, options: Namespace) -> DataFrame:
    """Extract documents (doc_id, url, text) from web pages (page_id, url, html)."""
    return extract_main_text(pages).selectExpr("page_id AS doc_id", "url", "text")


def _fit(docs: DataFrame, options: Namespace) -> None:
    """Fit the quality classifier on labelled documents and save it."""
    model = fit_quality_model(
        docs, _read_parquet(docs.sparkSession, options.labels), options.max_examples
    )
    save_quality_model(docs.sparkSession, model, options.output)


def _filter(docs: DataFrame, options: Namespace) -> DataFrame:
    """Filter out low-quality documents using a saved classifier."""
    return drop_low_quality(
        docs, load_quality_model(docs.sparkSession, options.model), options.threshold
    )


def _dedup(docs: DataFrame, options: Namespace) -> DataFrame:
    """Deduplicate documents by exact text match."""
    return drop_exact_duplicates(docs)


def _near_dedup(docs: DataFrame, options: Namespace) -> DataFrame:
    """Keep one document from each group of near duplicates."""
    return drop_near_duplicates(docs, options.shingle_words, options.max_distance)


def _line_dedup(docs: DataFrame, options: Namespace) -> DataFrame:
    """Remove passages that already appear earlier in the corpus."""
    return remove_repeated_lines(docs, options.window)


def _licenses(files: DataFrame, options: Namespace) -> DataFrame:
    """Detect the licence of each file (doc_id, path, text)."""
    return scan_licenses(files, min_similarity=options.min_similarity)


def _mix(docs: DataFrame, options: Namespace) -> DataFrame:
    """Downsample or upsample documents to match the given source weights."""
    weights = docs.sparkSession.createDataFrame(
        options.weight, "source string, weight double"
    )
    return mix_sources(
        docs, weights, MixConfig(options.budget, options.max_copies, seed=options.seed)
    )


def _encode(docs: DataFrame, options: Namespace) -> DataFrame:
    """Encode text as token ids."""
    return encode_texts(docs, options.tokenizer)


def _decode(rows: DataFrame, options: Namespace) -> DataFrame:
    """Decode token ids back into text."""
    return decode_tokens(rows, options.tokenizer)


def _shard(rows: DataFrame, options: Namespace) -> None:
    """Partition rows by doc_id into balanced shard directories."""
    write_shards(
        assign_shards(rows, options.shards, slack=options.slack), options.output
    )


def _index(vectors: DataFrame, options: Namespace) -> None:
    """Build and save a search index of vectors (vec_id, embedding)."""
    build_index(vectors, options.output)


def _search(queries: DataFrame, options: Namespace) -> DataFrame:
    """Find each vector's nearest neighbours in a saved index."""
    return nearest_neighbours(
        open_index(queries.sparkSession, options.index), queries, options.k
    )


def _read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(literal(path))


def _parse_weight(setting: str) -> tuple[str, float]:
    source, weight = setting.rsplit("=", 1)
    return source, float(weight)
