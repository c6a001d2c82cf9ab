"""List and read the files that feeds upload to a landing folder.

Files are listed into a manifest DataFrame, because Spark's own listing skips empty files and some
names. Large files go to Spark's readers, which split them across tasks. Those readers collect
every file's name and status on the driver, so small files, unless there are only a few, are read
directly by the tasks that process the manifest's partitions.
"""

import math
import posixpath
from collections import defaultdict
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.keys import (
    RAW_ZONE,
    has_supported_suffix,
    is_safe_path,
    is_sales_upload,
    mebibytes,
    file_suffix,
)
from tillhouse.operators.lookups import join_one_to_one
from tillhouse.runtime import folders
from tillhouse.runtime.parallel import run_concurrently
from tillhouse.runtime.workspace import materialize, new_folder
from tillhouse.schemas import RAW_SCHEMA, SALES_COLUMNS, ReadStatus
from tillhouse.sources import file_tasks
from tillhouse.sources.formats import (
    NamedFiles,
    Scan,
    SmallFiles,
    reader_of,
    whole_file_bytes,
)

cloudpickle.register_pickle_by_value(file_tasks)

# Approximate maximum number of files per read, because a reader holds all file names on the driver.
FILES_PER_READ = 100_000
# Up to this many files, Spark's readers need no listing job and are faster even for small files.
FEW_FILES = 32

_LISTING_SCHEMA = "source_file string, size_bytes bigint, modified_at timestamp"
_OUTCOME_SCHEMA = "source_file string, read_status string, skipped_lines bigint"
# Folder levels (upload day, then feed) to distribute across tasks before listing recursively.
_FAN_OUT_LEVELS = 2
# The estimated cost of opening a small file, in bytes read, and the minimum input that justifies a task.
_FILE_OPEN_COST_BYTES = 2**10
_MIN_TASK_BYTES = 2**18
# Spark skips names that start with `_` or `.`, and Hadoop parses a colon as a URI scheme separator.
_UNSUPPORTED_NAME_PATTERN = r"(\A|/)[_.][^/]*\z|:"


def require_landing_folder(spark: SparkSession, root: str) -> None:
    """Raise if `root` has no raw zone. Otherwise a mistyped path would look like a day without uploads."""
    if not folders.exists(spark, f"{root}/{RAW_ZONE}"):
        raise FileNotFoundError(f"{root} has no {RAW_ZONE} zone")


def file_manifest(spark: SparkSession, root: str, zone: str = RAW_ZONE) -> DataFrame:
    """Recursively list the supported files under `root/zone` without reading them.

    `source_file` is the key relative to `root`, exactly as stored. `zone` may also name a single file.
    """
    entries = _with_null_metadata(
        spark.range(1, numPartitions=1).select(
            F.lit(zone.rstrip("/")).alias("source_file")
        )
    )
    for _ in range(_FAN_OUT_LEVELS):
        entries = _repartition_by_file(_list_folders(entries, root, recursive=False))
    return _as_manifest(_list_folders(entries, root, recursive=True))


def manifest_for_keys(files: DataFrame, root: str) -> DataFrame:
    """Build a manifest of the given `source_file` keys that exist, without listing the landing folder."""
    entries = _with_null_metadata(files.filter(is_safe_path("source_file"))).distinct()
    return _as_manifest(
        _list_folders(_repartition_by_file(entries), root, recursive=True)
    )


def scan_files(
    manifest: DataFrame,
    root: str,
    staging_dir: str | None = None,
    missing_ok: bool = False,
    frozen: bool = True,
) -> Scan:
    """Return the records in the manifest's files, and the manifest with `read_status` and `skipped_lines` added.

    Records have the sales columns as strings, plus `source_file` and `format`. Columns are resolved
    by name per file: missing ones are null and unknown ones are ignored. Malformed or non-object
    JSON lines and unreadable Parquet files produce no rows, regardless of size. A missing file
    raises unless `missing_ok` is set. Results are read from `staging_dir`, which defaults to a new
    working folder. If `frozen` is false, JSON and small CSV files are not materialized there, and
    are re-read from the source each time a result is evaluated.
    """
    spark = manifest.sparkSession
    root, staging_dir = (
        folders.qualify_path(spark, path).rstrip("/")
        for path in (root, staging_dir or new_folder(spark, "scan"))
    )
    max_partition_bytes = spark._jconf.filesMaxPartitionBytes()
    observation = Observation()
    is_readable = F.expr("`exists` AND (format != 'parquet' OR layout IS NOT NULL)")
    is_small = is_readable & (
        F.col("bytes_now") <= whole_file_bytes(max_partition_bytes)
    )
    prepared = _stage_readable_paths(manifest, root, f"{staging_dir}/copies").observe(
        observation,
        F.count_if(is_readable).alias("readable"),
        F.count_if(is_small).alias("small"),
        F.min(F.when(~F.col("exists"), F.col("source_file"))).alias("gone"),
    )
    files = folders.write_parquet(prepared, f"{staging_dir}/prepared")
    metrics = observation.get
    if not missing_ok and metrics["gone"] is not None:
        raise FileNotFoundError(f"{metrics['gone']} is no longer in {root}")
    scans = []
    native_files = files.filter(is_readable)
    native_count = metrics["readable"]
    if metrics["small"] > FEW_FILES:
        scans.extend(
            _read_small_files(
                files.filter(is_small),
                root,
                max_partition_bytes,
                f"{staging_dir}/small",
                frozen,
            )
        )
        native_files = native_files.filter(~is_small)
        native_count = native_count - metrics["small"]
    key = _original_key(root, f"{staging_dir}/copies")
    num_chunks = math.ceil(native_count / FILES_PER_READ)
    for chunk in range(num_chunks):
        chunk_files = native_files.filter(
            F.pmod(F.xxhash64("source_file"), F.lit(num_chunks)) == chunk
        )
        scans.extend(
            _read_files_by_path(
                chunk_files, key, max_partition_bytes, f"{staging_dir}/{chunk}", frozen
            )
        )
    rows = folders.read_parquet(spark, f"{RAW_SCHEMA}, format string")
    outcomes = folders.read_parquet(spark, _OUTCOME_SCHEMA)
    for file_format, scan in scans:
        rows = rows.unionByName(scan.rows.withColumn("format", F.lit(file_format)))
        outcomes = outcomes.unionByName(scan.files, allowMissingColumns=True)
    fallback_status = (
        F.when(~F.col("exists"), ReadStatus.MISSING)
        .when(
            (F.col("format") == "parquet") & (F.col("size_bytes") > 0),
            ReadStatus.UNREADABLE,
        )
        .otherwise(ReadStatus.EMPTY)
    )
    statuses = join_one_to_one(files, outcomes, "source_file", "left")
    statuses = statuses.withColumn(
        "read_status", F.coalesce("read_status", fallback_status)
    )
    return Scan(
        rows,
        statuses.select(*manifest.columns, "read_status", "skipped_lines").fillna(
            {"skipped_lines": 0}
        ),
    )


def csv_scan(spark: SparkSession, root: str, zone: str = RAW_ZONE) -> DataFrame:
    """Read raw rows from the CSV files in a landing folder."""
    return scan_files(
        file_manifest(spark, root, zone).filter("format = 'csv'"), root, frozen=False
    ).rows.drop("format")


def multi_format_scan(
    spark: SparkSession, root: str, zone: str = RAW_ZONE
) -> DataFrame:
    """Read raw rows from the CSV, JSON Lines and Parquet files in a landing folder."""
    return scan_files(file_manifest(spark, root, zone), root, frozen=False).rows


def read_raw(spark: SparkSession, path: str, input_format: str = "csv") -> DataFrame:
    """Read raw rows from a CSV file or folder (`csv`), or from a table in the raw schema (`parquet`)."""
    if input_format == "parquet":
        return folders.read_parquet(spark, RAW_SCHEMA, path)
    if input_format != "csv":
        raise ValueError(f"unknown input format {input_format!r}")
    parent, name = posixpath.split(folders.qualify_path(spark, path))
    manifest = materialize(
        file_manifest(spark, parent, name).filter("format = 'csv'"), "manifest"
    )
    if manifest.isEmpty():
        raise FileNotFoundError(f"no .csv file at {path}")
    return scan_files(manifest, parent, frozen=False).rows.drop("format")


def write_objects(objects: DataFrame, root: str, multipart: bool = False) -> None:
    """Write a table of `object_key` and `content` as files under `root`.

    Keys that are not valid file paths under `root`, such as folder markers, are skipped; for a
    sales upload, such a key raises an error. With `multipart`, a key may have several rows, whose
    contents are concatenated in no particular order.
    """
    path_error = F.raise_error(
        F.format_string(
            "%s does not name a file inside the landing folder", "object_key"
        )
    )
    is_writable = F.when(is_safe_path("object_key"), True).when(
        is_sales_upload("object_key"), path_error
    )
    files = objects.select("object_key", "content").filter(is_writable)
    if multipart:
        files = files.repartition("object_key").sortWithinPartitions("object_key")
    write_partition = partial(
        file_tasks.write_files, root=folders.qualify_path(objects.sparkSession, root)
    )
    files.mapInArrow(write_partition, "files bigint").write.format("noop").mode(
        "append"
    ).save()


def _with_null_metadata(files: DataFrame) -> DataFrame:
    return files.selectExpr(
        "source_file", "bigint(NULL) AS size_bytes", "timestamp(NULL) AS modified_at"
    )


def _repartition_by_file(entries: DataFrame) -> DataFrame:
    return entries.repartition(
        entries.sparkSession.sparkContext.defaultParallelism, "source_file"
    )


def _list_folders(entries: DataFrame, root: str, recursive: bool) -> DataFrame:
    root = folders.qualify_path(entries.sparkSession, root)
    return entries.mapInArrow(
        partial(file_tasks.list_folders, root=root, recursive=recursive),
        _LISTING_SCHEMA,
    )


def _as_manifest(files: DataFrame) -> DataFrame:
    return files.filter(has_supported_suffix("source_file")).select(
        "source_file",
        file_suffix("source_file").alias("format"),
        "size_bytes",
        mebibytes("size_bytes").alias("file_size_mb"),
        "modified_at",
    )


def _stage_readable_paths(manifest: DataFrame, root: str, copies_dir: str) -> DataFrame:
    """Add each file's metadata and `path` to read, copying files with unsupported names to hex-encoded paths."""
    copy_path = F.concat(
        F.lit(f"{copies_dir}/"),
        F.regexp_replace(F.hex("source_file"), "(.{101})", "$1/"),
    )
    path = F.when(F.col("is_copied"), copy_path).otherwise(
        F.concat(F.lit(f"{root}/"), "source_file")
    )
    files = manifest.withColumn(
        "is_copied", F.col("source_file").rlike(_UNSUPPORTED_NAME_PATTERN)
    ).withColumn("path", path)
    schema = (
        files.schema[:]
        .add("exists", "boolean")
        .add("bytes_now", "long")
        .add("rows", "long")
        .add("layout", "string")
    )
    return files.mapInArrow(
        partial(file_tasks.prepare_files, root=root, columns=SALES_COLUMNS), schema
    )


def _original_key(root: str, copies_dir: str) -> Column:
    """Derive a row's original file key from `_metadata.file_path`."""
    path = F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )
    decoded_key = F.unhex(
        F.replace(F.substr(path, F.lit(len(copies_dir) + 2)), F.lit("/"))
    ).cast("string")
    return F.when(path.startswith(f"{copies_dir}/"), decoded_key).otherwise(
        F.substr(path, F.lit(len(root) + 2))
    )


def _read_files_by_path(
    files: DataFrame,
    key: Column,
    max_partition_bytes: int,
    staging_dir: str,
    frozen: bool,
) -> list[tuple[str, Scan]]:
    """Read the files with Spark's native readers, returning a (format, scan) pair per reader."""
    spark = files.sparkSession
    files_by_reader = defaultdict(list)
    for file in files.toArrow().to_pylist():
        files_by_reader[reader_of(file, max_partition_bytes)].append(file)
    file_sets = {
        reader: NamedFiles(frozen, spark, group, key)
        for reader, group in files_by_reader.items()
    }
    reads = (
        partial(reader, file_set, f"{staging_dir}/{reader.__name__}")
        for reader, file_set in file_sets.items()
    )
    return list(
        zip(
            (group[0]["format"] for group in files_by_reader.values()),
            run_concurrently(spark, *reads),
        )
    )


def _read_small_files(
    files: DataFrame,
    root: str,
    max_partition_bytes: int,
    staging_dir: str,
    frozen: bool,
) -> list[tuple[str, Scan]]:
    """Read small files whole on the executors, returning a (format, scan) pair per format.

    Only the totals for each format and schema are collected to the driver.
    """
    spark = files.sparkSession
    listings = defaultdict(dict)
    readers = {}
    aggregates = map(
        F.expr,
        ("count(*) AS files", "sum(bytes_now) AS bytes", "max(bytes_now) AS bytes_now"),
    )
    for stats in files.groupBy("format", "layout").agg(*aggregates).collect():
        cost_bytes = stats.bytes + stats.files * _FILE_OPEN_COST_BYTES
        min_partitions = min(
            spark.sparkContext.defaultParallelism,
            math.ceil(cost_bytes / _MIN_TASK_BYTES),
        )
        group = files.filter(
            (F.col("format") == stats.format) & F.col("layout").eqNullSafe(stats.layout)
        )
        listings[stats.format][stats.layout] = group.repartition(
            max(min_partitions, math.ceil(cost_bytes / max_partition_bytes)),
            "source_file",
        )
        readers[stats.format] = reader_of(stats.asDict(), max_partition_bytes)
    file_sets = {
        file_format: SmallFiles(frozen, root, by_schema)
        for file_format, by_schema in listings.items()
    }
    reads = (
        partial(readers[file_format], file_set, f"{staging_dir}/{file_format}")
        for file_format, file_set in file_sets.items()
    )
    return list(zip(file_sets, run_concurrently(spark, *reads)))
