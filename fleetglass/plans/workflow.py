"""Telemetry job orchestration, backfills and reprocessing of late-arriving data.

Scheduling is left to the external scheduler that launches the application. These functions only
determine pending work from the run tracker, so they are idempotent.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    lit,
    regexp_extract,
)
from pyspark.sql.types import StructType

from fleetglass.functions.dates import (
    ONE_DAY,
    as_date,
    is_in_dates,
    date_range,
    time_literal,
)
from fleetglass.operators.ranking import range_cluster
from fleetglass.plans import telemetry
from fleetglass.plans.telemetry import ACTIVITY, MONTHLY, NETWORKS
from fleetglass.schemas import BIGINT, DATE, DEVICE_ACTIVITY, STRING, columns
from fleetglass.session import map_concurrently, create_small_dataframe
from fleetglass.sources import files
from fleetglass.sources.readers import scan_sparse_range, scan_table
from fleetglass.sources.runs import FAILED, SUCCEEDED, RunStore, RunTracker
from fleetglass.sources.tags import DEVICE_OUTPUT, record_write_time, with_tag
from fleetglass.sources.writers import replace_partitions

log = logging.getLogger(__name__)

EXTRACT = "extract"
CONSOLIDATE = "consolidate"
MAX_RETRIES = 3

# Stored outputs keyed by run date and output name.
Outputs = Mapping[tuple[date, str], DataFrame]


@dataclass(frozen=True)
class TelemetryWorkflow:
    """Runs the telemetry jobs on two sources and one store. See ``RunTracker`` for ``history``."""

    spark: SparkSession
    activity_source: str
    snapshot_source: str
    store: RunStore
    history: DataFrame | None = None

    def run(self, run_date: date | str | None = None) -> Outputs:
        """Run both extracts, then the consolidation. Return the outputs written by this call."""
        run_date = as_date(run_date)
        return self.resume(run_date, run_date)

    def resume(self, start: date | str, end: date | str | None = None) -> Outputs:
        """Run the pending jobs of the monthly runs scheduled from ``start`` to ``end``.

        A failed job is retried up to three times. If it still fails, no subsequent jobs run.
        """
        run_dates = date_range(as_date(start), as_date(end), "month")
        tracker = RunTracker(self.spark, self.store, "month", self.history)
        finished = tracker.finished()
        outputs = {}
        for run_date in run_dates:
            for job_name, job in (
                (EXTRACT, self.extract),
                (CONSOLIDATE, self._consolidate),
            ):
                if (run_date, job_name) not in finished:
                    outputs.update(_run_with_retries(tracker, run_date, job_name, job))
        return outputs

    def backfill(
        self, start: date | str, end: date | str | None, grain: str = "day"
    ) -> list[date]:
        """Backfill the extracts for all pending daily or monthly runs and return their run dates.

        Activity for all runs is extracted in a single Spark job. Monthly runs also write their
        monthly extract, as in :meth:`run`.
        """
        run_dates = date_range(as_date(start), as_date(end), grain)
        tracker = RunTracker(self.spark, self.store, grain, self.history)
        finished = tracker.finished()
        pending = [
            run_date for run_date in run_dates if (run_date, EXTRACT) not in finished
        ]
        if not pending:
            return []
        dates = [run_date - ONE_DAY for run_date in pending]
        activity_df = scan_sparse_range(
            self.spark,
            self.activity_source,
            DEVICE_ACTIVITY,
            "event_date",
            dates[0],
            dates[-1],
        )
        _store_daily_extracts(activity_df, self.store, dates)
        if grain == "month":
            map_concurrently(self.spark, self._monthly_extract, pending)
        tracker.record(pending, EXTRACT, SUCCEEDED)
        return pending

    def extract(self, run_date: date) -> Outputs:
        """Write both extracts for a run, overwriting earlier output regardless of tracker state."""
        jobs = (self._activity_extract, self._monthly_extract)
        activity_df, monthly_df = map_concurrently(
            self.spark, lambda job: job(run_date), jobs
        )
        return {(run_date, ACTIVITY): activity_df, (run_date, MONTHLY): monthly_df}

    def _activity_extract(self, run_date: date) -> DataFrame:
        return telemetry.run_activity_extract(
            self.spark, self.activity_source, self.store, run_date
        )

    def _monthly_extract(self, run_date: date) -> DataFrame:
        return telemetry.run_monthly_extract(
            self.spark, self.snapshot_source, self.store, run_date
        )

    def _consolidate(self, run_date: date) -> Outputs:
        return {
            (run_date, NETWORKS): telemetry.run_consolidation(
                self.spark, self.store, run_date
            )
        }


def _run_with_retries(
    tracker: RunTracker, run_date: date, job_name: str, job: Callable[[date], Outputs]
) -> Outputs:
    attempt = 1
    while True:
        try:
            outputs = job(run_date)
        except Exception:
            tracker.record([run_date], job_name, FAILED, attempt)
            if attempt > MAX_RETRIES:
                raise
            log.warning(
                "Attempt %d at %s for %s failed",
                attempt,
                job_name,
                run_date,
                exc_info=True,
            )
            attempt += 1
        else:
            tracker.record([run_date], job_name, SUCCEEDED, attempt)
            return outputs


def parse_run_date(path: Column) -> Column:
    """Derive the run date from a partition path. Monthly extracts map to the first of a month."""

    def parse_partition_date(key: str) -> Column:
        return regexp_extract(path, f"(?:^|/){key}=([^/]*)", 1).try_cast("date")

    next_day = date_add(parse_partition_date("event_date"), 1)
    next_month = add_months(parse_partition_date("last_month"), 1)
    return coalesce(parse_partition_date("run_date"), next_day, next_month)


def summarize_outputs(spark: SparkSession, outputs: Outputs) -> DataFrame:
    """Return the row count and distinct device count of each output, including empty outputs."""
    schema = columns(
        run_date=DATE, output_name=STRING, row_count=BIGINT, device_count=BIGINT
    )
    summaries = (
        df.agg(lit(run_date), lit(name), count("*"), count_distinct("device_id"))
        for (run_date, name), df in outputs.items()
    )
    return reduce(DataFrame.union, summaries, create_small_dataframe(spark, [], schema))


def _store_daily_extracts(
    activity_df: DataFrame, store: RunStore, dates: Sequence[date]
) -> None:
    """Write the extracts for multiple event dates, with the same result as separate daily runs."""
    filtered_df = activity_df.filter(is_in_dates("event_date", dates))
    extract_df = with_tag(
        telemetry.extract_activity(filtered_df, "event_date"), DEVICE_OUTPUT
    )
    partitions = [f"event_date={day}" for day in dates]
    clustered_df = range_cluster(extract_df, ["event_date", "device_id"])
    replace_partitions(clustered_df, store.folder(ACTIVITY), ["event_date"], partitions)
    for day in dates:
        record_write_time(
            activity_df.sparkSession,
            store.folder(ACTIVITY, event_date=day),
            store.written_at,
        )


def read_daily_extracts(
    spark: SparkSession, store: RunStore, output: str = ACTIVITY
) -> DataFrame:
    """Read all daily extracts in a store, including the ``event_date`` partition column."""
    schema = StructType([*telemetry.EXTRACT_SCHEMA]).add("event_date", DATE)
    if not files.exists(spark, store.folder(output)):
        return create_small_dataframe(spark, [], schema)
    return scan_table(spark, store.folder(output), schema)


def rerun_late_days(
    activity_df: DataFrame,
    store: RunStore,
    since: datetime | str | None,
    until: datetime | str,
) -> list[date]:
    """Reprocess and return the event dates with rows received in ``[since, until)``.

    Each partition is rebuilt from all its rows received before ``until``. Rows with a null
    ``received_at`` are treated as pre-existing. If ``since`` is None, run a full initial load.
    """
    received_at = col("received_at")
    received_df = activity_df.filter(
        received_at.isNull() | (received_at < time_literal(until))
    )
    new_df = (
        received_df
        if since is None
        else received_df.filter(received_at >= time_literal(since))
    )
    dates_df = (
        telemetry.extract_activity(new_df, "event_date").select("event_date").distinct()
    )
    affected_dates = sorted(row.event_date for row in dates_df.collect())
    if affected_dates:
        _store_daily_extracts(received_df, store, affected_dates)
    return affected_dates
