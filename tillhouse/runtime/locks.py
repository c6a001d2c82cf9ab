"""Table locks that serialize writers across threads and applications sharing a catalog."""

import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from tillhouse.runtime.folders import validate_path_segment

_MAX_BACKOFF_SECONDS = 5


@contextmanager
def table_lock(
    spark: SparkSession, table: str, holder: str, wait_seconds: float = 3600
) -> Iterator[None]:
    """Lock the table by creating the view `<table>_lock`, which the catalog allows only one writer to do.

    The view records its holder, so a retry of a crashed run can reacquire that run's lock.
    """
    lock_view = f"{table}_lock"
    start_time = time.monotonic()
    while (current_holder := _try_lock(spark, lock_view, holder)) != holder:
        elapsed = time.monotonic() - start_time
        if elapsed > wait_seconds:
            raise TimeoutError(
                f"run {current_holder} holds {table}: retry that run, or drop the view {lock_view}"
            )
        time.sleep(min(0.05 + elapsed / 10, _MAX_BACKOFF_SECONDS))
    try:
        yield
    finally:
        spark.sql("DROP VIEW IDENTIFIER(?)", [lock_view])


def release_abandoned_lock(spark: SparkSession, table: str, holder: str) -> None:
    """Release the lock if an earlier attempt by `holder` finished its work but crashed before unlocking."""
    if _get_lock_holder(spark, f"{table}_lock") == holder:
        spark.sql("DROP VIEW IDENTIFIER(?)", [f"{table}_lock"])


def _try_lock(spark: SparkSession, lock_view: str, holder: str) -> str | None:
    """Try to acquire the lock and return its current holder, or None if it was just released."""
    with _suppress_error_conditions(
        "TABLE_OR_VIEW_ALREADY_EXISTS", "TABLE_OR_VIEW_NOT_FOUND"
    ):
        spark.sql(
            f"CREATE VIEW IF NOT EXISTS {lock_view} COMMENT '{validate_path_segment(holder)}' AS SELECT 1 AS held"
        )
    return _get_lock_holder(spark, lock_view)


def _get_lock_holder(spark: SparkSession, lock_view: str) -> str | None:
    with _suppress_error_conditions("TABLE_OR_VIEW_NOT_FOUND"):
        return spark.catalog.getTable(lock_view).description
    return None


@contextmanager
def _suppress_error_conditions(*conditions: str) -> Iterator[None]:
    """Suppress the given `AnalysisException` conditions, which are expected when racing another writer."""
    try:
        yield
    except AnalysisException as error:
        if error.getCondition() not in conditions:
            raise
