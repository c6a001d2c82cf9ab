"""Detect each file's licence from its own notices or the nearest licence file in an ancestor folder.

Notices and licence files are matched to templates by cosine similarity of sparse TF-IDF vectors,
computed as a join on terms. IDF weights come from the templates alone, so a file's result does not
depend on corpus size. Each distinct text is scored once, and ancestors are resolved once per
distinct folder.

Surrounding words dilute a short notice's similarity, so template-length sliding windows are also scored.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.llm.license_templates import TEMPLATES
from tillhouse.llm.rows import quoted_col, project, text_or_empty
from tillhouse.operators.lookups import Lookup
from tillhouse.operators.ordering import first_per_key
from tillhouse.runtime.workspace import materialize

UNRECOGNISED = "NOASSERTION"

_LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)(un)?(licen[cs]e|copying)([-_][\w.-]+?|\.lesser)?(\.(txt|md|rst))?$"
)
_OTHER_SUFFIX_PATTERN = r"(?i)\.(?!txt$|md$|rst$|lesser$)[a-z]+$"
# These stems mark a sentence or line as legal text. Matches at most _NOTICE_GAP apart form one notice.
_LEGAL_STEMS = "cc0,commons,copyright,distribut,liab,licen,permission,public domain,reserved,warrant".split(
    ","
)
_NOTICE_GAP = 4
# A line break may end a notice or just wrap it, so each text is split both ways.
_SPLIT_PATTERNS = (r"\n\s*|(?<=[.!?])\s+", r"\n[^\w\n]*+\n|(?<=[.!?])\s+")
# Windows never cross a sentence boundary. The period in `v. 2.0` is not a boundary.
_SENTENCE_END_PATTERN = r"(?<=[.!?])\s++(?!\d)"
# A term is distinctive if it appears in at most this fraction of the licences.
_DISTINCTIVE_TERM_RATIO = 1 / 3
_TERM_PATTERN = r"\p{L}+|\d+(?:\.\d+)?"


def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_similarity: float = 0.7,
    id_col: str = "doc_id",
    path_col: str = "path",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's `doc_id`, `path`, `license`, `similarity`, `origin` and declaring `license_path`.

    A header may appear anywhere in a text of any length. Multiple matches are ranked by the number
    of terms shared with the template, then similarity, then licence name. Licence files in the
    same folder are ranked the same way, with the path as the final tie-breaker.

    `origin` is `header`, `license_file`, `inherited`, or `none` (with null licence columns). An
    unmatched licence file is `NOASSERTION` and overrides those in parent folders. Null and empty
    texts declare no licence, and a null path inherits none. Ids may be null, duplicate rows are
    preserved, empty input gives empty output, and other columns are ignored.
    """
    texts = project(
        files,
        doc_id=quoted_col(id_col),
        path=quoted_col(path_col).cast("string"),
        text=F.lower(text_or_empty(text_col)),
    )
    parsed_files = materialize(
        _with_passages(texts).withColumn("file", F.monotonically_increasing_id()),
        "passages",
    )
    passages = parsed_files.select(
        "file", F.explode("passages").alias("text")
    ).withColumn("passage", F.sha2("text", 256))
    match_order = [F.desc_nulls_last("common_terms"), F.desc("similarity"), "license"]
    matches = _match_passages(
        passages.drop("file").distinct(), templates, min_similarity
    )
    matches = first_per_key(matches, ["passage"], match_order)
    file_matches = first_per_key(
        Lookup.store(matches).join(passages.drop("text"), "passage"),
        ["file"],
        match_order,
    )
    classified = parsed_files.drop("passages").join(
        file_matches.drop("passage"), "file", "left"
    )
    classified = classified.withColumn(
        "license", F.coalesce("license", F.when(F.col("is_license_file"), UNRECOGNISED))
    )
    classified = materialize(classified, "licenses")
    return _inherit_licenses(
        classified,
        first_per_key(
            classified.filter("is_license_file"), ["folder"], [*match_order, "path"]
        ),
    )


def match_templates(
    passages: DataFrame, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return the closest template's `license`, `similarity` and `common_terms` for each (`passage`, `text`) row.

    Only data from the caller's templates is broadcast, so the broadcast size is independent of the passages.
    """
    template_terms = materialize(
        _count_template_terms(passages.sparkSession, templates), "templates"
    )
    doc_freq = F.broadcast(
        template_terms.groupBy("term").agg(
            F.count_distinct("passage.license").alias("licenses")
        )
    )

    def compute_normalized_tfidf(term_counts: DataFrame) -> DataFrame:
        idf = 1 + F.log((1 + len(templates)) / (1 + F.coalesce("licenses", F.lit(0))))
        weighted = term_counts.join(doc_freq, "term", "left").withColumn(
            "weight", (1 + F.log("count")) * idf
        )
        norm = F.sqrt(F.sum(F.col("weight") ** 2).over(Window.partitionBy("passage")))
        return weighted.select(
            "passage", "term", (F.col("weight") / norm).alias("weight")
        )

    postings = F.broadcast(
        compute_normalized_tfidf(template_terms).toDF(
            "template", "term", "template_weight"
        )
    )
    similarities = (
        compute_normalized_tfidf(_count_terms(passages))
        .join(postings, "term")
        .groupBy("passage", "template")
        .agg(
            F.expr("round(sum(weight * template_weight), 9) AS similarity"),
            F.count("*").alias("common_terms"),
        )
    )
    best_matches = first_per_key(
        similarities, ["passage"], [F.desc("similarity"), "template"]
    )
    return best_matches.select(
        "passage", "template.license", "similarity", "common_terms"
    )


def _match_passages(
    passages: DataFrame, templates: Mapping[str, Sequence[str]], min_similarity: float
) -> DataFrame:
    """Return all matches for each `passage`, from its full text or any of its windows."""
    candidates = passages.unionByName(
        _extract_candidate_windows(passages, templates)
    ).withColumn("wording", F.sha2("text", 256))
    candidates = materialize(candidates, "wordings")
    scored = match_templates(
        candidates.selectExpr("wording AS passage", "text").distinct(), templates
    )
    matches = scored.filter(F.col("similarity") >= min_similarity).withColumnRenamed(
        "passage", "wording"
    )
    return (
        Lookup.store(matches).join(candidates.drop("text"), "wording").drop("wording")
    )


def _extract_candidate_windows(
    passages: DataFrame, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Extract each sentence's template-length windows that contain the template's distinctive and legal terms.

    One rare term can dominate a short text's similarity, so without this filter `MIT distributed` would match `MIT License`.
    """
    profiles = materialize(
        _build_template_profiles(passages.sparkSession, templates), "shapes"
    )
    anchors = F.lit(profiles.agg(F.collect_set("anchor")).first()[0]).cast(
        "array<string>"
    )
    length = F.col("length")

    def extract_windows_at(pos: Column) -> Column:
        starts = F.sequence(F.greatest(pos - length + 1, F.lit(1)), pos)
        windows = F.transform(starts, lambda start: F.slice("terms", start, length))
        candidates = F.filter(
            windows,
            lambda window: F.forall(
                "telling", lambda term: F.array_contains(window, term)
            ),
        )
        texts = F.transform(candidates, lambda window: F.array_join(window, " "))
        return F.filter(
            texts, lambda text: F.forall("stems", lambda stem: text.contains(stem))
        )

    anchor_positions = F.array_compact(
        F.transform("terms", lambda term, i: F.when(term == F.col("anchor"), i + 1))
    )
    return (
        passages.select(
            "passage", F.explode(F.split("text", _SENTENCE_END_PATTERN)).alias("text")
        )
        .filter(_has_legal_terms(F.col("text")))
        .select("passage", _tokenize().alias("terms"))
        .withColumn("anchor", F.explode(F.array_intersect("terms", anchors)))
        .join(F.broadcast(profiles), "anchor")
        .filter(F.size(F.array_except("telling", "terms")) == 0)
        .select(
            "passage",
            F.explode(
                F.array_distinct(
                    F.flatten(F.transform(anchor_positions, extract_windows_at))
                )
            ).alias("text"),
        )
    )


def _build_template_profiles(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return each template's `length` in terms, distinctive terms (`telling`), legal `stems` and rarest term (`anchor`)."""
    license_count = F.size(
        F.collect_set("passage.license").over(Window.partitionBy("term"))
    )
    is_distinctive = F.col("licenses") <= math.ceil(
        len(templates) * _DISTINCTIVE_TERM_RATIO
    )
    stems = F.filter(F.lit(_LEGAL_STEMS), lambda stem: F.col("term").contains(stem))
    return (
        _count_template_terms(spark, templates)
        .withColumn("licenses", license_count)
        .groupBy("passage")
        .agg(
            F.sum("count").cast("int").alias("length"),
            F.collect_list(F.when(is_distinctive, F.col("term"))).alias("telling"),
            F.flatten(F.collect_set(stems)).alias("stems"),
            F.min(F.struct("licenses", "term"))["term"].alias("anchor"),
        )
        .drop("passage")
    )


def _count_template_terms(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    template_rows = [
        ((name, i), text)
        for name, texts in templates.items()
        for i, text in enumerate(texts)
    ]
    schema = "passage struct<license: string, number: int>, text string"
    return _count_terms(spark.createDataFrame(template_rows, schema).coalesce(1))


def _count_terms(passages: DataFrame) -> DataFrame:
    return (
        passages.select("passage", F.explode(_tokenize()).alias("term"))
        .groupBy("passage", "term")
        .count()
    )


def _tokenize() -> Column:
    """Split `text` into words and numbers, normalizing `licence` to `license` and `v2.0` to `2`."""
    us_spelling = F.replace(F.lower("text"), F.lit("licenc"), F.lit("licens"))
    normalized = F.regexp_replace(us_spelling, r"v(?=\d)|(?<=\d)\.0\b", " ")
    return F.regexp_extract_all(normalized, F.lit(_TERM_PATTERN), 0)


def _with_passages(texts: DataFrame) -> DataFrame:
    """Replace each text with its `passages`: candidate notices, plus the full text for licence files."""
    path = F.coalesce("path", F.lit(""))
    files = texts.withColumn(
        "is_license_file",
        path.rlike(_LICENSE_FILE_PATTERN) & ~path.rlike(_OTHER_SUFFIX_PATTERN),
    )
    files = files.withColumn(
        "text",
        F.when(
            F.col("is_license_file") | _has_legal_terms(F.col("text")), F.col("text")
        ),
    )
    files = files.withColumn(
        "passages",
        F.when(F.col("is_license_file"), F.array("text")).otherwise(F.array()),
    )
    for pattern in _SPLIT_PATTERNS:
        legal_indices = F.array_compact(
            F.transform("parts", lambda part, i: F.when(_has_legal_terms(part), i))
        )
        files = files.withColumn("parts", F.split("text", pattern)).withColumn(
            "legal", legal_indices
        )
        files = files.withColumn(
            "passages", F.array_union("passages", _candidate_notices())
        )
    return files.select(
        "doc_id",
        "path",
        _parent_path_segments("path").alias("folder"),
        "is_license_file",
        "passages",
    )


def _parent_path_segments(path_col: str) -> Column:
    """Split a file's parent path into normalized segments. `..` moves up one level, but never above the root."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0)))
        return (
            F.when(segment == "..", parent)
            .when(segment.isin("", "."), acc)
            .otherwise(F.array_append(acc, segment))
        )

    return F.aggregate(
        F.split(F.regexp_replace(path_col, "[^/]*$", ""), "/"),
        F.array().cast("array<string>"),
        apply_segment,
    )


def _has_legal_terms(text: Column) -> Column:
    return F.greatest(*(text.contains(stem) for stem in _LEGAL_STEMS))


def _candidate_notices() -> Column:
    """Build candidates from the `parts` indexed by `legal`: each alone, each with the next part, and each full run."""

    def join_parts(first: Column, last: Column) -> Column:
        return F.array_join(F.slice("parts", first + 1, last - first + 1), " ")

    def is_run_end(i: Column) -> Column:
        return F.coalesce(
            F.get("legal", i + 1) - F.get("legal", i) > _NOTICE_GAP, F.lit(True)
        )

    run_starts = F.filter("legal", lambda _, i: is_run_end(i - 1))
    run_ends = F.filter("legal", lambda _, i: is_run_end(i))
    short_notices = F.flatten(
        F.transform("legal", lambda i: F.array(join_parts(i, i), join_parts(i, i + 1)))
    )
    return F.concat(short_notices, F.zip_with(run_starts, run_ends, join_parts))


def _inherit_licenses(classified: DataFrame, license_files: DataFrame) -> DataFrame:
    """Fill in missing licences from the nearest ancestor folder that has a licence file."""
    license_info = F.struct(
        "license", "similarity", F.col("path").alias("license_path")
    )
    folder_licenses = Lookup.store(
        license_files.select(
            F.col("folder").alias("ancestor"), license_info.alias("inherited")
        )
    )
    ancestors = (
        classified.select("folder")
        .distinct()
        .withColumn("depth", F.explode(F.sequence(F.lit(0), F.array_size("folder"))))
        .withColumn("ancestor", F.slice("folder", 1, F.col("depth")))
    )
    nearest_license = F.max_by("inherited", "depth").alias("inherited")
    inherited_licenses = (
        folder_licenses.join(ancestors, "ancestor")
        .groupBy("folder")
        .agg(nearest_license)
    )
    resolved_license = F.when(F.col("license").isNotNull(), license_info).otherwise(
        F.col("inherited")
    )
    origin = (
        F.when(F.col("is_license_file"), "license_file")
        .when(F.col("license").isNotNull(), "header")
        .when(F.col("inherited").isNotNull(), "inherited")
        .otherwise("none")
    )
    return (
        Lookup.store(inherited_licenses)
        .join(classified, "folder", "left")
        .withColumns({"origin": origin, "found": resolved_license})
        .select(
            "doc_id",
            "path",
            "found.license",
            "found.similarity",
            "origin",
            "found.license_path",
        )
    )
