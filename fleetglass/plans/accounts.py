"""Account summaries and device flag trends from the monthly snapshots."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    last,
    lit,
    struct,
    trunc,
    when,
)

from fleetglass.functions.dates import month_label
from fleetglass.operators.columns import filter_not_null
from fleetglass.operators.skew import HotKeys, lookup_join
from fleetglass.operators.two_hops import count_two_hops
from fleetglass.plans.scores import device_risk
from fleetglass.schemas import DEVICE_FLAGS, DEVICE_MAP


def aggregate_device_flags(df: DataFrame, *keys: str) -> DataFrame:
    """Aggregate each flag by device and ``keys``: true if any row is true, null if all are null."""
    grouped = filter_not_null(df, "device_id").groupBy(*keys, "device_id")
    return grouped.agg(*(F.max(flag).alias(flag) for flag in DEVICE_FLAGS))


def count_flagged(df: DataFrame, *keys: str) -> DataFrame:
    """Count distinct ``devices`` per group and, in one column per flag, those with the flag set."""
    counts = (count_if(flag).alias(flag) for flag in DEVICE_FLAGS)
    return (
        aggregate_device_flags(df, *keys)
        .groupBy(*keys)
        .agg(count("*").alias("devices"), *counts)
    )


def account_monthly_adoption(monthly_extract: DataFrame) -> DataFrame:
    """Count devices by month and account, in total and per flag."""
    return count_flagged(monthly_extract, "month", "account_id")


def device_flag_changes(snapshots: DataFrame) -> DataFrame:
    """Count devices per month and flag that turned it on or off since its last non-null value."""
    states = aggregate_device_flags(
        snapshots.withColumn("month", trunc("snapshot_date", "month")), "month"
    )
    # Each window partition has at most one row per month, even if the input repeats a device.
    device_window = Window.partitionBy("device_id").orderBy("month")
    preceding_window = device_window.rowsBetween(Window.unboundedPreceding, -1)

    def compute_flag_delta(flag):
        previous_value = last(flag, ignorenulls=True).over(preceding_window)
        return (col(flag).cast("int") - previous_value.cast("int")).alias(flag)

    changes = states.select("month", *map(compute_flag_delta, DEVICE_FLAGS))
    return (
        changes.unpivot("month", list(DEVICE_FLAGS), "flag_name", "change")
        .filter(col("change").isNotNull())
        .groupBy("month", "flag_name")
        .agg(
            count("*").alias("compared"),
            count_if(col("change") > 0).alias("turned_on"),
            count_if(col("change") < 0).alias("turned_off"),
        )
        .withColumn("month", month_label(col("month")))
    )


def _installations(account_devices: DataFrame, device_map: DataFrame) -> DataFrame:
    """Count distinct installations per account, for all devices and for flagged devices only."""
    scopes = when(col("is_flagged"), lit([False, True])).otherwise(lit([False]))
    scoped_devices = account_devices.withColumn("only_flagged", explode(scopes))
    counts = count_two_hops(
        scoped_devices.select(struct("account_id", "only_flagged"), "device_id"),
        filter_not_null(
            device_map.select(*DEVICE_MAP.names), *DEVICE_MAP.names
        ).distinct(),
    )
    flagged_count = when(col("start.only_flagged"), col("ends"))
    return counts.groupBy("start.account_id").agg(
        F.max("ends").alias("instances"),
        F.max(flagged_count).alias("flagged_instances"),
    )


def account_score_summary(
    snapshot: DataFrame, device_map: DataFrame, scores: DataFrame
) -> DataFrame:
    """Compute each account's mean score and its total and flagged device and installation counts."""
    pairs = filter_not_null(snapshot, "account_id", "device_id").select(
        "account_id", "device_id"
    )
    hot_keys = HotKeys(pairs, ["device_id"])
    account_devices = lookup_join(
        pairs.distinct(), device_risk(scores), ["device_id"], "left", hot_keys
    )
    accounts = account_devices.groupBy("account_id").agg(
        count("*").alias("devices"),
        count_if("is_flagged").alias("flagged_devices"),
        avg("score").alias("mean_score"),
    )
    count_cols = ["devices", "flagged_devices", "instances", "flagged_instances"]
    joined = accounts.join(
        _installations(account_devices, device_map), "account_id", "left"
    )
    return joined.fillna(0, count_cols).select("account_id", *count_cols, "mean_score")
