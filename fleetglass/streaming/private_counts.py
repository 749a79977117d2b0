"""Streaming differentially private daily active device counts, published once each day closes."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from fleetglass.functions.dates import (
    ONE_DAY,
    date_range,
    seconds_into_day,
    time_literal,
    utc_now,
)
from fleetglass.operators import privacy
from fleetglass.operators.columns import filter_not_null
from fleetglass.operators.counting import cell_counts, fill_missing_counts
from fleetglass.operators.privacy import NOISY_COUNT_COL
from fleetglass.schemas import DATE, columns
from fleetglass.session import create_small_dataframe
from fleetglass.sources import files
from fleetglass.sources.merged_table import MergedTable
from fleetglass.sources.readers import scan_table
from fleetglass.sources.releases import ReleaseStore
from fleetglass.sources.tags import DEVICE_DATA, with_tag
from fleetglass.sources.writers import write_parquet
from fleetglass.streaming.micro_batches import for_each_batch

_EVENT_DATE_SCHEMA = columns(event_date=DATE)


class DailyPrivateCountPublisher:
    """Publishes a noisy count for each day from ``first_day`` to ``last_day``, even empty days.

    Only on-time rows, received within ``open_hours`` of the start of their event date, are counted.
    Rows should arrive in ``received_at`` order: a day closes once the latest ``received_at`` among
    on-time rows passes the end of its window. Timestamps in the future or long after ``last_day``
    are treated as invalid and never close a day.

    On-time rows that arrive after their day has closed go to a side table. That table and the
    device state for open days are stored separately from the release, which never contains exact
    or partial counts.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        first_day: date,
        last_day: date,
        epsilon: float = 1.0,
        open_hours: int = 72,
        seed: int | None = None,
    ):
        privacy.require_positive("epsilon", epsilon)
        self._spark = spark
        self._path = path
        self._first_day = first_day
        self._last_day = last_day
        self._epsilon = epsilon
        self._open_for = timedelta(hours=open_hours)
        self._seed = seed
        self._release = ReleaseStore(spark, files.join(path, "release"))
        self._devices = MergedTable(
            spark, files.join(path, "open_days"), self._still_open, DEVICE_DATA
        )
        self._first_open, published_days = first_day, self._release.periods()
        while self._first_open.isoformat() in published_days:
            self._first_open += ONE_DAY

    def start(self, activity: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the streaming query, or resume it from its checkpoint."""
        events = activity.select("event_date", "device_id", "received_at")
        return for_each_batch(
            events, self._add, files.join(self._path, "_checkpoint"), interval
        )

    def finish(self) -> None:
        """Publish all remaining days. Call only after the stream has permanently ended."""
        self._publish_through(self._last_day)

    def read(self) -> DataFrame:
        """Return the published daily counts."""
        return self._release.read()

    def read_missed(self) -> DataFrame:
        """Return on-time rows that arrived after their day was published, with their ``batch``."""
        return scan_table(self._spark, files.join(self._path, "missed"))

    def _still_open(self, devices: DataFrame) -> DataFrame:
        is_open = col("event_date").between(self._first_open, self._last_day)
        return devices.filter(is_open).distinct()

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        delay_seconds = seconds_into_day(col("received_at"), col("event_date"))
        on_time_df = batch_df.filter(delay_seconds < self._open_for.total_seconds())
        # Skip batches that were already merged. A retried batch may have closed days on its first
        # attempt, and its rows for those days must not be recorded as missed.
        if f"batch-{batch_id}" not in self._devices:
            device_events = filter_not_null(on_time_df, "device_id")
            is_closed = col("event_date").between(
                self._first_day, self._first_open - ONE_DAY
            )
            missed_df = with_tag(device_events.filter(is_closed), DEVICE_DATA)
            write_parquet(
                missed_df, files.join(self._path, "missed", f"batch={batch_id}")
            )
            self._devices.merge(f"batch-{batch_id}", device_events.drop("received_at"))
        cutoff = datetime.combine(self._last_day, time.min) + 2 * self._open_for
        valid_df = on_time_df.filter(
            col("received_at") <= time_literal(min(utc_now(), cutoff))
        )
        if max_received_at := valid_df.agg(F.max("received_at")).first()[0]:
            self._publish_through(
                min((max_received_at - self._open_for).date(), self._last_day)
            )

    def _publish_through(self, end_date: date) -> None:
        if not (days := date_range(self._first_open, end_date, "day")):
            return
        devices = (
            self._devices.read()
            if self._devices
            else create_small_dataframe(self._spark, [], _EVENT_DATE_SCHEMA)
        )
        closed_counts = cell_counts(
            devices.filter(col("event_date") <= end_date), ["event_date"]
        )
        counts = fill_missing_counts(closed_counts, "event_date", days)
        noisy_counts = privacy.add_noise(
            counts, ["event_date"], self._epsilon, seed=self._seed
        )
        release_df = (
            privacy.round_counts(noisy_counts)
            .drop("cnt")
            .withColumnRenamed(NOISY_COUNT_COL, "priv_devices")
        )
        self._release.publish(
            release_df, [day.isoformat() for day in days], self._epsilon
        )
        self._first_open = end_date + ONE_DAY
