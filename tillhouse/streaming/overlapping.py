"""Start a load as soon as its files arrive, without waiting for earlier loads.

Runs clean, snapshot, validate and stage their rows concurrently. They commit in arrival order, so
an order always comes from the first batch that contains it, regardless of which run is faster.
Each run publishes its order ids to later runs, so that they can skip staging those orders.
"""

from collections import deque
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime
from hashlib import sha1
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.plans.ingest import load_facts
from tillhouse.plans.runs import Run
from tillhouse.runtime.folders import (
    count_finished,
    is_finished,
    qualify_path,
    read_parquet,
    write_parquet,
)
from tillhouse.schemas import RAW_SCHEMA
from tillhouse.sources.fact_table import FactTable
from tillhouse.streaming.batches import for_each_batch


class _LaunchedRun(NamedTuple):
    """A run's futures: `claim` resolves once its rows are cleaned, and `end` once it finishes."""

    claim: Future
    end: Future


class OverlappingLoads:
    """A context manager that runs up to `at_once` loads concurrently.

    Each micro-batch is persisted before its run starts. On entry, it resumes any runs that a
    previous process may have left unfinished. On exit, it waits for all loads and raises if any failed.
    """

    def __init__(
        self, table: FactTable, root: str, at_once: int = 8, at: datetime | None = None
    ):
        self._table = table
        self._root = qualify_path(table.spark, root)
        self._at_once = at_once
        self._at = at
        self._pool = ThreadPoolExecutor(at_once)
        self._running: deque[_LaunchedRun] = deque()
        # Bind to the caller's job group now, because a stream cancels its own group when it stops.
        self._task = inheritable_thread_target(table.spark)(self._load)

    def __enter__(self) -> "OverlappingLoads":
        received_count = count_finished(self._table.spark, self._delivery)
        for batch_id in range(
            max(received_count - self._at_once - 1, 0), received_count
        ):
            self._launch(batch_id)
        return self

    def __exit__(self, *_exc_info) -> None:
        self._pool.shutdown()
        for run in self._running:
            run.end.result()

    def watch(
        self, raw: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Launch a run for each micro-batch of raw rows. A file must not span micro-batches."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if not is_finished(batch_df.sparkSession, self._delivery(batch_id)):
                write_parquet(batch_df, self._delivery(batch_id), "overwrite")
                self._launch(batch_id)

        return for_each_batch(
            raw, process_batch, f"{self._root}/checkpoint", trigger_interval
        )

    def _launch(self, batch_id: int) -> None:
        previous_run = self._running[-1].end if self._running else None
        if len(self._running) == self._at_once:
            self._running[0].end.result()
            self._running.popleft()
        earlier_claims = [run.claim for run in self._running if not run.end.done()]
        claim = Future()
        run_future = self._pool.submit(
            self._task, batch_id, previous_run, earlier_claims, claim
        )
        # Resolve the claim even if the run fails early, so that later runs do not block on it.
        run_future.add_done_callback(lambda _: claim.done() or claim.set_result(None))
        self._running.append(_LaunchedRun(claim, run_future))

    def _load(
        self,
        batch_id: int,
        previous_run: Future | None,
        earlier_claims: list[Future],
        claim: Future,
    ) -> None:
        run = Run.start(
            self._root,
            f"{sha1(self._root.encode()).hexdigest()[:16]}-{batch_id:06d}",
            self._at,
        )
        raw = read_parquet(self._table.spark, RAW_SCHEMA, self._delivery(batch_id))
        load_facts(
            raw,
            self._table,
            run,
            after=previous_run,
            ahead=earlier_claims,
            announce=claim.set_result,
        )

    def _delivery(self, batch_id: int) -> str:
        return f"{self._root}/received/{batch_id}"
