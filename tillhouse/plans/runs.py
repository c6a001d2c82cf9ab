"""Output paths and writers for a job run."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from tillhouse.operators.tracking import metric_points
from tillhouse.runtime.folders import validate_path_segment, is_finished, write_parquet
from tillhouse.runtime.workspace import unique_name
from tillhouse.sources.documents import write_documents

# The zones under an output root.
REPORTS = "metadata"
ERRORS = "errors"
QUARANTINED = "quarantine"
SNAPSHOTS = "processed"
REJECTS = "rejects"
LEDGER = "ledger"
AUDIT = "job_tracking"
METRICS = "metrics"
EXAMINED = "examined"
FINDINGS = "findings"
WITHDRAWN = "withdrawn"
WITHDRAWN_FILES = "withdrawn_files"

# Writes a DataFrame to a path with the given save mode and returns the data read back from that path.
Writer = Callable[[DataFrame, str, str], DataFrame]


@dataclass(frozen=True)
class Run:
    """A single job run, which owns the directory `root/<zone>/run=<run_id>` in every zone.

    A retry with the same id overwrites those directories, so it never duplicates rows. Once the run
    is `committed` (its orders are in the fact table), completed outputs are no longer overwritten.
    """

    root: str
    run_id: str
    at: datetime
    committed: bool = False

    @classmethod
    def start(
        cls, root: str, run_id: str | None = None, at: datetime | None = None
    ) -> "Run":
        """Create a run, defaulting to the current time and a unique run id."""
        at = at or datetime.now(UTC)
        return cls(
            root,
            validate_path_segment(run_id or unique_name(f"{at:%Y%m%d_%H%M%S}")),
            at,
        )

    def folder(self, zone: str) -> str:
        """Return this run's output directory in the given zone."""
        return f"{self.root}/{zone}/run={validate_path_segment(self.run_id)}"

    def store(
        self, df: DataFrame, zone: str, writer: Writer = write_parquet
    ) -> DataFrame:
        """Write this run's output to a zone and read it back."""
        if self.committed and is_finished(df.sparkSession, self.folder(zone)):
            # Without limit(0), Spark would run the shuffles even though "ignore" mode skips the write.
            return writer(df.limit(0), self.folder(zone), "ignore")
        return writer(df, self.folder(zone), "overwrite")

    def track(self, audit_df: DataFrame) -> DataFrame:
        """Write audit records and their metric points, and return the stored records."""
        stored_df = self.store(audit_df, AUDIT, write_documents)
        self.store(metric_points(stored_df), METRICS)
        return stored_df
