"""Directory operations using the Hadoop FileSystem API, which resolves paths exactly as Spark does."""

import re
from bisect import bisect_left
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Write options that enable the `_SUCCESS` marker, which clusters often turn off.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

_FOLDER_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]*")


def validate_path_segment(name: str) -> str:
    """Return `name` if it is safe as a single path segment, otherwise raise `ValueError`."""
    if not _FOLDER_NAME_PATTERN.fullmatch(name):
        raise ValueError(
            f"{name!r} must start with a letter or digit and hold only those, '_', '.' and '-'"
        )
    return name


def literal(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def to_jvm_path_list(spark: SparkSession, paths: Iterable[str]) -> Sequence[str]:
    """Return the glob-escaped paths as a JVM list. Passing a Python list would cost one Py4J call per path."""
    joined = "\0".join(map(literal, paths))
    return (
        spark._jvm.java.util.regex.Pattern.compile("\0").splitAsStream(joined).toList()
        if joined
        else []
    )


def read_parquet(
    spark: SparkSession, schema: StructType | str, *paths: str
) -> DataFrame:
    """Read Parquet from the paths without glob expansion. The result is empty if no path is given."""
    return spark.read.schema(schema).parquet(*map(literal, paths))


def read_recursive(
    spark: SparkSession, schema: StructType | str, path: str
) -> DataFrame:
    """Recursively read the committed Parquet files under `path`. The result is empty if it does not exist."""
    paths = [literal(path)] if exists(spark, path) else []
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*paths)


def write_parquet(rows: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write the rows as Parquet and read them back, so that downstream steps do not recompute them."""
    rows.write.options(**SUCCESS_MARKER_OPTIONS).parquet(path, mode)
    return read_parquet(rows.sparkSession, rows.schema, path)


def write_once(rows: DataFrame, path: str) -> DataFrame:
    """Write the rows unless `path` is already complete, then read it back, so that retries see the same data."""
    if is_finished(rows.sparkSession, path):
        return read_parquet(rows.sparkSession, rows.schema, path)
    return write_parquet(rows, path, "overwrite")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with the scheme and authority that Spark would use."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def size_bytes(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return (
        file_system.getContentSummary(hadoop_path).getLength()
        if file_system.exists(hadoop_path)
        else 0
    )


def is_finished(spark: SparkSession, path: str) -> bool:
    """Return whether the directory has a `_SUCCESS` marker (see `SUCCESS_MARKER_OPTIONS`)."""
    return exists(spark, f"{path}/_SUCCESS")


def finished_folders(spark: SparkSession, parent: str) -> list[str]:
    """Return the names of the subdirectories of `parent` that have a `_SUCCESS` marker."""
    file_system, marker_glob = resolve_hadoop_path(
        spark, f"{literal(parent)}/*/_SUCCESS"
    )
    return [
        marker.getPath().getParent().getName()
        for marker in file_system.globStatus(marker_glob) or []
    ]


def count_finished(spark: SparkSession, path_for_index: Callable[[int], str]) -> int:
    """Count the completed directories in a sequence written in order from 0, using binary search to avoid a listing."""
    upper_bound = 0
    while is_finished(spark, path_for_index(upper_bound)):
        upper_bound = 2 * upper_bound + 1
    return bisect_left(
        range(upper_bound),
        True,
        key=lambda index: not is_finished(spark, path_for_index(index)),
    )


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Move a directory with a single rename. Does nothing if `source` does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, source)
    if file_system.exists(hadoop_path) and not file_system.rename(
        hadoop_path, resolve_hadoop_path(spark, target)[1]
    ):
        raise OSError(f"could not move {source} to {target}")


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
