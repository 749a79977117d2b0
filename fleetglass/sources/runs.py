"""Output paths and job completion tracking for pipeline runs."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode
from pyspark.sql.types import ArrayType, StructType

from fleetglass.functions.dates import utc_now
from fleetglass.operators.columns import filter_equals
from fleetglass.schemas import DATE, RUN_TRACKER
from fleetglass.sources import files
from fleetglass.sources.journal import Journal

DEFAULT_VERSION = "V1"
# Maps each run mode (production, pre-production, test) to its canonical name in storage.
RUN_MODES = {"prod": "Prod", "ppe": "PPE", "test": "Test"}

SUCCEEDED = "succeeded"
FAILED = "failed"


def normalize_run_mode(run_mode: str) -> str:
    """Return the canonical name of a run mode, matched case-insensitively."""
    if run_mode.lower() not in RUN_MODES:
        raise ValueError(f"run mode must be one of {list(RUN_MODES)}, got {run_mode!r}")
    return RUN_MODES[run_mode.lower()]


def run_folder(path: str, version: str, run_mode: str) -> str:
    """Return a dataset's partition path for the given version and run mode."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", version):
        raise ValueError(f"version must be a plain name such as 'V1', got {version!r}")
    return files.join(
        path, f"version={version}", f"run_mode={normalize_run_mode(run_mode)}"
    )


@dataclass(frozen=True)
class RunStore:
    """Output locations under ``root``, isolated by run mode and version.

    ``written_at`` overrides the write time recorded for outputs, which defaults to the actual time.
    """

    root: str
    run_mode: str
    version: str = DEFAULT_VERSION
    written_at: datetime | str | None = None

    def __post_init__(self):
        run_folder(self.root, self.version, self.run_mode)

    def folder(self, output: str, **period: date | str) -> str:
        """Return the path of an output, or of one of its partitions such as ``run_date=...``."""
        dataset_path = run_folder(
            files.join(self.root, output), self.version, self.run_mode
        )
        return files.join(
            dataset_path, *(f"{name}={value}" for name, value in period.items())
        )


class RunTracker:
    """Tracks daily or monthly job attempts for one store.

    ``history`` is a read-only table of attempts recorded externally, for example by a scheduler.
    New attempts are written to the store's own tracker.
    """

    def __init__(
        self,
        spark: SparkSession,
        store: RunStore,
        grain: str,
        history: DataFrame | None = None,
    ):
        self._open_journal = partial(
            Journal, spark, files.join(store.folder("tracker"), grain)
        )
        self._history = history
        self._scope = {
            "grain": grain,
            "version": store.version,
            "run_mode": normalize_run_mode(store.run_mode),
        }

    def finished(self) -> set[tuple[date, str]]:
        """Return the run date and name of every job that has succeeded at least once."""
        completed = set()
        for attempts_df in (
            self.attempts() if self._open_journal() else None,
            self._history,
        ):
            if attempts_df is not None:
                succeeded_df = filter_equals(
                    attempts_df, {**self._scope, "status": SUCCEEDED}
                )
                jobs_df = succeeded_df.select("run_date", "job_name").distinct()
                completed.update(map(tuple, jobs_df.collect()))
        return completed

    def record(
        self, run_dates: Sequence[date], job: str, status: str, attempt: int = 1
    ) -> None:
        """Record the outcome of a job attempt for all the run dates it covered."""
        outcome = {
            "job_name": job,
            "attempt": attempt,
            "status": status,
            "finished_at": utc_now(),
        }
        self._open_journal().add(
            f"{job}-{status}", {"run_dates": run_dates, **self._scope, **outcome}
        )

    def attempts(self) -> DataFrame:
        """Return the attempts recorded in this store, with the same columns as ``history``."""
        journal_schema = StructType(RUN_TRACKER.fields[1:]).add(
            "run_dates", ArrayType(DATE)
        )
        journal_df = self._open_journal().as_table(journal_schema)
        return journal_df.withColumn("run_date", explode("run_dates")).select(
            *RUN_TRACKER.names
        )
