"""Streaming activity extraction and tables updated incrementally from the activity feed.

Each job stores its outputs and checkpoints under its ``path``. Writes are keyed by batch ID, so
replaying a micro-batch after a restart is idempotent.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_dt_interval
from pyspark.sql.streaming import StreamingQuery

from fleetglass.functions.dates import start_of_hour
from fleetglass.operators.columns import with_subnet
from fleetglass.operators.counting import add_up_counts, count_and_last_seen
from fleetglass.plans import telemetry
from fleetglass.plans.scores import device_risk
from fleetglass.plans.telemetry import ADDRESS_KEYS, RECENT_ADDRESSES
from fleetglass.plans.upkeep import DeviceAddresses
from fleetglass.plans.workflow import read_daily_extracts
from fleetglass.sources import files
from fleetglass.sources.merged_table import MergedTable
from fleetglass.sources.readers import scan_table
from fleetglass.sources.runs import RunStore
from fleetglass.sources.tags import DEVICE_DATA, with_tag
from fleetglass.sources.writers import overwrite_partitions, write_parquet
from fleetglass.streaming.micro_batches import for_each_batch

STREAMED_ACTIVITY = "streamed_activity"


class StreamingActivityExtractor:
    """Appends incoming rows to the extract for their event date, however late they arrive."""

    def __init__(self, spark: SparkSession, store: RunStore):
        self._spark = spark
        self._store = store

    def start(
        self, activity_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the streaming query."""
        extract_df = telemetry.extract_activity(activity_df, "event_date")
        checkpoint = self._store.folder(f"_{STREAMED_ACTIVITY}_checkpoint")
        return for_each_batch(extract_df, self._store_batch, checkpoint, interval)

    def read(self) -> DataFrame:
        """Return the stored rows, including their ``event_date``."""
        return read_daily_extracts(self._spark, self._store, STREAMED_ACTIVITY)

    def _store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Avoid Spark's file sink because its metadata log would prevent erasing rows later.
        df = with_tag(batch_df, DEVICE_DATA).withColumn("batch", lit(batch_id))
        folder = self._store.folder(STREAMED_ACTIVITY)
        overwrite_partitions(
            df.hint("rebalance", "event_date"), folder, ["event_date", "batch"]
        )


class RecentNetworksUpdater:
    """Incrementally maintains each device's most recent addresses.

    Totals per device and address are stored in a tagged table rather than in streaming state, so
    erasure applies to them. Last-seen times never decrease, so an address can enter a device's top
    ``n`` only in a batch that updates it. Each batch therefore stores only its top updated totals.
    """

    def __init__(self, spark: SparkSession, path: str, n: int = RECENT_ADDRESSES):
        def get_latest_addresses(totals_df):
            latest_df = totals_df.groupBy(*ADDRESS_KEYS).agg(
                F.max("cnt").alias("cnt"), F.max("client_time").alias("client_time")
            )
            return telemetry.latest_addresses(latest_df, n)

        self._path = path
        self._totals = DeviceAddresses(spark, files.join(path, "totals"))
        self._lists = MergedTable(
            spark, files.join(path, "networks"), get_latest_addresses, DEVICE_DATA
        )

    def start(
        self, activity_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the streaming query."""
        events_df = activity_df.select(*ADDRESS_KEYS, "client_time")
        return for_each_batch(
            events_df, self._add, files.join(self._path, "_checkpoint"), interval
        )

    def read(self) -> DataFrame:
        """Return each device's recent addresses, with the same columns as batch consolidation."""
        return telemetry.add_network_columns(self._lists.read())

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        self._totals.merge_activity(f"batch-{batch_id}", batch_df)
        self._lists.merge(f"batch-{batch_id}", self._totals.read_changed(ADDRESS_KEYS))


class SubnetHourlyAggregator:
    """Counts events per subnet and event-time hour, quarantining late or future-dated rows.

    A row is quarantined if ``client_time`` and ``received_at`` are more than ``tolerance_hours``
    apart. Each batch's counts are added to the stored totals, so rows may arrive out of order.
    """

    def __init__(self, spark: SparkSession, path: str, tolerance_hours: int = 24):
        def sum_counts(counts_df):
            return counts_df.groupBy("hour_start", "ip_anchor").agg(
                F.sum("cnt").alias("cnt")
            )

        self._spark = spark
        self._path = path
        self._tolerance_hours = tolerance_hours
        self._table = MergedTable(spark, files.join(path, "counts"), sum_counts)

    def start(
        self, activity_df: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start or resume the aggregation and quarantine queries."""
        hour_start = start_of_hour(col("client_time")).alias("hour_start")
        valid_df = with_subnet(activity_df.filter(self._is_timely()))
        events_df = valid_df.select(hour_start, "ip_anchor", lit(1).alias("cnt"))
        quarantine_df = activity_df.filter(~self._is_timely())
        checkpoint = files.join(self._path, "_checkpoint")
        return [
            for_each_batch(
                events_df, self._count, files.join(checkpoint, "counts"), interval
            ),
            for_each_batch(
                quarantine_df,
                self._set_aside,
                files.join(checkpoint, "untimely"),
                interval,
            ),
        ]

    def read(self) -> DataFrame:
        """Return the current counts, including hourly windows that are still open."""
        return self._table.read()

    def read_untimely(self) -> DataFrame:
        """Return the quarantined rows, with their batch ID in the ``batch`` column."""
        return scan_table(self._spark, files.join(self._path, "untimely"))

    def _is_timely(self) -> Column:
        tolerance = make_dt_interval(hours=lit(self._tolerance_hours))
        received = col("received_at")
        return (
            col("client_time")
            .between(received - tolerance, received + tolerance)
            .eqNullSafe(True)
        )

    def _count(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.merge(f"batch-{batch_id}", batch_df)

    def _set_aside(self, batch_df: DataFrame, batch_id: int) -> None:
        folder = files.join(self._path, "untimely", f"batch={batch_id}")
        write_parquet(with_tag(batch_df, DEVICE_DATA), folder)


class FlaggedDeviceTracker:
    """Tracks the daily activity of flagged devices.

    Each batch is aggregated to one row per device and day before it is joined to the scores, so a
    flagged hot device does not skew the join and no state is kept for unflagged devices.
    """

    def __init__(self, spark: SparkSession, path: str, scores_df: DataFrame):
        def merge_daily_counts(counts_df):
            max_score = F.max("score").alias("score")
            return add_up_counts(
                counts_df, ["device_id", "event_date"], "client_time", max_score
            )

        self._path = path
        self._flagged = device_risk(scores_df).filter("is_flagged").drop("is_flagged")
        folder = files.join(path, "sightings")
        self._table = MergedTable(spark, folder, merge_daily_counts, DEVICE_DATA)

    def start(
        self, activity_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the streaming query."""
        events_df = activity_df.select("device_id", "event_date", "client_time")
        return for_each_batch(
            events_df, self._add, files.join(self._path, "_checkpoint"), interval
        )

    def read(self) -> DataFrame:
        """Return the event count, last-seen time and score for each flagged device and day."""
        return self._table.read()

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        counts_df = count_and_last_seen(
            batch_df, ["device_id", "event_date"], "client_time"
        )
        self._table.merge(
            f"batch-{batch_id}", counts_df.join(self._flagged, "device_id")
        )
