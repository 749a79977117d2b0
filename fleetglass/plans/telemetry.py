"""Activity and monthly telemetry extracts, and consolidation of each device's recent networks.

The ``run_*`` functions read a source, write an output to a :class:`RunStore` and read it back.
Outputs are clustered and sorted by device, and tagged as device data with a seven-day retention
period. A rerun overwrites only its own output.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetglass.functions.dates import ONE_DAY, as_date, month_window
from fleetglass.operators.columns import add_ip_parts, add_month_label, filter_not_null
from fleetglass.operators.counting import count_and_last_seen
from fleetglass.operators.ranking import latest_n_per_key
from fleetglass.schemas import DEVICE_ACTIVITY, DEVICE_FLAGS, MONTHLY_SNAPSHOTS
from fleetglass.sources import files
from fleetglass.sources.readers import (
    scan_month_lookback,
    scan_table,
    scan_trailing_days,
)
from fleetglass.sources.runs import RunStore
from fleetglass.sources.tags import DEVICE_OUTPUT, with_tag
from fleetglass.sources.writers import (
    write_clustered,
    write_dated_partition,
    write_hash_clustered,
)

# Output table names in a RunStore.
ACTIVITY = "activity"
MONTHLY = "monthly"
NETWORKS = "networks"

# The activity source version to read, extra lookback days in trailing mode, month-end snapshots
# per monthly extract, and addresses kept per device.
VIEW_VERSION = 6
TRAILING_LOOKBACK = 30
MONTHS = 6
RECENT_ADDRESSES = 10

EXTRACT_SCHEMA = DEVICE_ACTIVITY[:3]
ADDRESS_KEYS = ("device_id", "client_ip")


def extract_activity(activity: DataFrame, *keep: str) -> DataFrame:
    """Select the device, address, timestamp and ``keep`` columns for the current view version."""
    current = activity.filter(col("view_version") == VIEW_VERSION)
    return current.select(*EXTRACT_SCHEMA.names, *keep)


def extract_monthly(snapshots: DataFrame) -> DataFrame:
    """Select the month, device, account and flags from snapshot rows with a non-null account ID."""
    account_snapshots = add_month_label(
        filter_not_null(snapshots, "account_id"), "snapshot_date"
    )
    return account_snapshots.select("month", "device_id", "account_id", *DEVICE_FLAGS)


def latest_addresses(addresses: DataFrame, n: int = RECENT_ADDRESSES) -> DataFrame:
    """Return the ``n`` latest addresses per device, with rank ``rn``. Expects one row per pair."""
    return latest_n_per_key(addresses, ["device_id"], "client_time", ["client_ip"], n)


def add_network_columns(ranked_addresses: DataFrame) -> DataFrame:
    """Add subnet and host columns. Runs after ranking to avoid parsing discarded rows."""
    parsed = add_ip_parts(ranked_addresses)
    return parsed.select(
        *ADDRESS_KEYS, "ip_anchor", "ip_host", "cnt", "client_time", "rn"
    )


def recent_device_networks(activity: DataFrame, n: int = RECENT_ADDRESSES) -> DataFrame:
    """Return each device's ``n`` latest addresses with event counts and last-seen timestamps."""
    addresses = count_and_last_seen(activity, ADDRESS_KEYS, "client_time")
    return add_network_columns(latest_addresses(addresses, n))


def run_activity_extract(
    spark: SparkSession,
    source: str,
    store: RunStore,
    run_date: date | str | None = None,
    trailing: bool = False,
) -> DataFrame:
    """Write the activity partition for the day before ``run_date`` (default: today in UTC).

    In ``trailing`` mode, the same partition contains the 31 days ending on that day.
    """
    run_date = as_date(run_date)
    lookback = TRAILING_LOOKBACK if trailing else 0
    activity = scan_trailing_days(
        spark, source, DEVICE_ACTIVITY, "event_date", run_date, lookback
    )
    extract = with_tag(extract_activity(activity), DEVICE_OUTPUT)
    write_fn = partial(write_clustered, keys=["device_id"])
    return write_dated_partition(
        extract, store, ACTIVITY, {"event_date": run_date - ONE_DAY}, write_fn
    )


def read_monthly_extract(
    spark: SparkSession, source: str, end_date: date | str, months: int = MONTHS
) -> DataFrame:
    """Return the extract for the ``months`` month-ends before ``end_date`` without writing it."""
    snapshots = scan_month_lookback(
        spark, source, MONTHLY_SNAPSHOTS, "snapshot_date", end_date, months
    )
    return extract_monthly(snapshots)


def run_monthly_extract(
    spark: SparkSession,
    source: str,
    store: RunStore,
    end_date: date | str,
    months: int = MONTHS,
) -> DataFrame:
    """Write the monthly extract to a partition keyed by its first and last month."""
    first_month, last_month = month_window(as_date(end_date), months)
    partition = {
        "first_month": f"{first_month:%Y-%m}",
        "last_month": f"{last_month:%Y-%m}",
    }
    extract = with_tag(
        read_monthly_extract(spark, source, end_date, months), DEVICE_OUTPUT
    )
    write_fn = partial(write_hash_clustered, keys=["device_id"])
    return write_dated_partition(extract, store, MONTHLY, partition, write_fn)


def run_consolidation(
    spark: SparkSession, store: RunStore, run_date: date | str | None = None
) -> DataFrame:
    """Write recent networks from the previous day's extract to the ``run_date`` partition."""
    run_date = as_date(run_date)
    extract_path = store.folder(ACTIVITY, event_date=run_date - ONE_DAY)
    if not files.is_complete(spark, extract_path):
        raise FileNotFoundError(
            f"the activity extract {extract_path} is missing or incomplete; run it for {run_date} first"
        )
    networks = recent_device_networks(scan_table(spark, extract_path, EXTRACT_SCHEMA))
    # Ranking has already partitioned the rows by device, so no further shuffle is needed.
    sorted_networks = with_tag(networks, DEVICE_OUTPUT).sortWithinPartitions(
        "device_id"
    )
    return write_dated_partition(
        sorted_networks, store, NETWORKS, {"run_date": run_date}
    )
