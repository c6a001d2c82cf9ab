"""Submit independent Spark jobs concurrently, so that one job's stragglers overlap with another's work."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], T], at_once: int = 8
) -> list[T]:
    """Run the actions in threads that inherit the caller's job group, and return their results.

    All actions finish before the first failure is raised, so a retry never races an in-flight write.
    """
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def meanwhile(spark: SparkSession, action: Callable[[], T]) -> Iterator[Future[T]]:
    """Run the action in a background thread, yield its future, and wait for it on exit."""
    with ThreadPoolExecutor(1) as pool:
        yield pool.submit(inheritable_thread_target(spark)(action))
