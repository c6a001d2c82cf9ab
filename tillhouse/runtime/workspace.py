"""Working directories on the cluster's shared storage.

Lineage is truncated by writing Parquet there. Unlike cached blocks, the files survive executor loss,
and Spark knows their size when it decides whether to broadcast them.
"""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.runtime.folders import resolve_hadoop_path, write_parquet

# Directories created by this process and not yet removed. Nothing else is ever deleted.
_own_folders: set[str] = set()


def shared_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    if root := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="tillhouse-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def unique_name(label: str) -> str:
    """Return a unique directory, table or run name prefixed with `label`."""
    return f"{label}_{uuid4().hex[:16]}"


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared root and register it for cleanup by `clear_workspace`."""
    path = f"{shared_root(spark)}/{unique_name(label)}"
    _own_folders.add(path)
    return path


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Compute the rows once by writing them to a new working directory and reading them back."""
    return write_parquet(rows, new_folder(rows.sparkSession, label))


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield the path of a temporary directory that is deleted on exit."""
    path = new_folder(spark, label)
    try:
        yield path
    finally:
        _delete_workspace_folder(spark, path)


def clear_workspace(spark: SparkSession) -> None:
    """Delete every working directory created by this process. Call it once all results have been written."""
    for path in list(_own_folders):
        _delete_workspace_folder(spark, path)


def _delete_workspace_folder(spark: SparkSession, path: str) -> None:
    _own_folders.remove(path)
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.delete(hadoop_path, True)
