"""Subnet and device analytics based on IP addresses in the activity feed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    greatest,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    least,
    lit,
    posexplode,
    size,
    sort_array,
)

from fleetglass.functions.dates import days_between, date_range, time_literal, utc_now
from fleetglass.operators.columns import filter_not_null, with_subnet
from fleetglass.operators.counting import count_and_last_seen, fill_missing_counts
from fleetglass.operators.ranking import latest_n_per_key, top_n_per_key
from fleetglass.operators.sketches import distinct_sketch
from fleetglass.operators.skew import HotKeys, lookup_join
from fleetglass.plans import telemetry
from fleetglass.plans.scores import device_risk
from fleetglass.sources.readers import scan_table
from fleetglass.sources.scratch import materialize, materialize_and_count

TRAILING_DAYS = telemetry.TRAILING_LOOKBACK + 1


def device_subnet_events(activity: DataFrame) -> DataFrame:
    """Return activity rows that have both a device ID and a subnet, adding ``ip_anchor``."""
    return with_subnet(filter_not_null(activity, "device_id"))


def _recent_addresses(activity: DataFrame) -> DataFrame:
    """Select each device's ten latest addresses, then drop those without a subnet."""
    device_events = filter_not_null(activity, "device_id")
    addresses = count_and_last_seen(
        device_events, telemetry.ADDRESS_KEYS, "client_time"
    )
    return with_subnet(
        telemetry.latest_addresses(addresses).select(*telemetry.ADDRESS_KEYS)
    )


def subnet_risk_profile(activity: DataFrame, scores: DataFrame) -> DataFrame:
    """Aggregate counts and risk scores of recently seen devices per subnet."""
    device_subnets = (
        _recent_addresses(activity).select("device_id", "ip_anchor").distinct()
    )
    return (
        device_subnets.join(device_risk(scores), "device_id", "left")
        .groupBy("ip_anchor")
        .agg(
            count("*").alias("devices"),
            count("score").alias("scored_devices"),
            count_if("is_flagged").alias("flagged_devices"),
            avg("score").alias("mean_score"),
        )
    )


def new_device_subnets(
    activity: DataFrame, inactive_days: int = TRAILING_DAYS
) -> DataFrame:
    """Find dates when a device first uses a subnet or returns after more than ``inactive_days``."""
    events = device_subnet_events(activity)
    visits = events.select("device_id", "ip_anchor", "event_date").distinct()
    # Each window partition has at most one row per day, even for high-volume devices.
    window = Window.partitionBy("device_id", "ip_anchor").orderBy("event_date")
    with_previous = visits.withColumn("previous_date", lag("event_date").over(window))
    gap_days = datediff("event_date", "previous_date")
    return with_previous.filter(gap_days.isNull() | (gap_days > inactive_days))


def devices_sharing_addresses(
    activity: DataFrame, gateway_threshold: int = 20
) -> DataFrame:
    """Return pairs of devices that share recent addresses, such as in a household or office.

    Addresses recently used by more than ``gateway_threshold`` devices are excluded as gateways,
    since sharing one does not imply that devices are related.
    """
    address_keys = ["client_ip", "ip_anchor"]
    # Threshold + 1 devices is enough to detect a gateway without collecting its full device list.
    capped = top_n_per_key(
        _recent_addresses(activity), address_keys, ["device_id"], gateway_threshold + 1
    )
    device_lists = capped.groupBy(*address_keys).agg(
        sort_array(collect_list("device_id")).alias("devices")
    )
    shared_addresses = device_lists.filter(
        size("devices").between(2, gateway_threshold)
    )
    exploded = shared_addresses.select(
        "*", posexplode("devices").alias("place", "device_a")
    )
    remaining_devices = F.slice("devices", col("place") + 2, gateway_threshold)
    return (
        exploded.select(
            "device_a", explode(remaining_devices).alias("device_b"), "ip_anchor"
        )
        .groupBy("device_a", "device_b")
        .agg(
            count("*").cast("int").alias("shared_addresses"),
            size(collect_set("ip_anchor")).alias("shared_subnets"),
        )
    )


def propagate_scores(
    activity: DataFrame, scores: DataFrame, iterations: int = 5
) -> DataFrame:
    """Estimate scores for unscored devices from devices in the same subnets.

    Each iteration averages device scores per subnet, then assigns each unscored device the mean of
    its subnets' scores. Known scores never change, so they are summed per subnet once and only the
    unscored device-subnet pairs are joined again.
    """
    if iterations < 1:
        raise ValueError(f"at least one iteration is needed, got {iterations}")
    device_subnets = (
        device_subnet_events(activity).select("device_id", "ip_anchor").distinct()
    )
    known_scores = device_risk(scores).select("device_id", "score")
    pairs = lookup_join(
        device_subnets,
        known_scores,
        ["device_id"],
        "left",
        HotKeys(activity, ["device_id"]),
    )
    pairs, unscored_count = materialize_and_count(
        pairs, "device-subnets", col("score").isNull()
    )

    unscored = pairs.filter(col("score").isNull()).drop("score")
    hot_subnets = HotKeys(unscored, ["ip_anchor"], unscored_count)
    hot_devices = HotKeys(unscored, ["device_id"], unscored_count)
    scored = filter_not_null(pairs, "score")
    known_totals = scored.groupBy("ip_anchor").agg(
        F.sum("score").alias("total"), count("*").alias("n")
    )
    contributions = known_totals
    for _ in range(iterations):
        subnet_means = contributions.groupBy("ip_anchor").agg(
            (F.sum("total") / F.sum("n")).alias("score")
        )
        with_subnet_scores = lookup_join(
            unscored, subnet_means, ["ip_anchor"], hot=hot_subnets
        )
        estimates = with_subnet_scores.groupBy("device_id").agg(
            avg("score").alias("estimate")
        )
        estimates = materialize(estimates, "estimates")
        with_estimates = lookup_join(
            unscored, estimates, ["device_id"], hot=hot_devices
        )
        contributions = known_totals.union(
            with_estimates.select("ip_anchor", "estimate", lit(1))
        )

    devices = pairs.groupBy("device_id").agg(F.max("score").alias("score"))
    return devices.join(estimates, "device_id", "left").select(
        "device_id",
        coalesce("score", "estimate").alias("score"),
        col("score").isNotNull().alias("is_known"),
    )


def devices_per_subnet(activity: DataFrame) -> DataFrame:
    """Return the exact event count and approximate distinct device count per subnet."""
    approx_devices = hll_sketch_estimate(distinct_sketch("device_id")).alias(
        "approx_devices"
    )
    return (
        with_subnet(activity)
        .groupBy("ip_anchor")
        .agg(count("*").alias("cnt"), approx_devices)
    )


def store_daily_summaries(activity: DataFrame, path: str) -> None:
    """Append one summary row per day with the event count and device and address HLL sketches.

    If a day is reprocessed for late-arriving data, its new summary supersedes the previous one.
    """
    by_date = telemetry.extract_activity(activity, "event_date").groupBy("event_date")
    summaries = by_date.agg(
        count("*").alias("cnt"),
        distinct_sketch("device_id").alias("devices"),
        distinct_sketch("client_ip").alias("addresses"),
    )
    timestamped = summaries.withColumn("summarized_at", time_literal(utc_now()))
    timestamped.write.mode("append").parquet(path)


def trailing_active_devices(
    spark: SparkSession,
    path: str,
    first_run: date,
    last_run: date,
    days: int = TRAILING_DAYS,
) -> DataFrame:
    """Count events, devices and addresses in the ``days`` before each run date, using summaries."""
    summaries = latest_n_per_key(
        scan_table(spark, path), ["event_date"], "summarized_at", (), 1
    )
    run_dates = days_between(
        greatest(date_add("event_date", 1), lit(first_run)),
        least(date_add("event_date", days), lit(last_run)),
    )
    trailing_counts = (
        summaries.withColumn("run_date", explode(run_dates))
        .groupBy("run_date")
        .agg(
            F.sum("cnt").alias("cnt"),
            hll_sketch_estimate(hll_union_agg("devices")).alias("approx_devices"),
            hll_sketch_estimate(hll_union_agg("addresses")).alias("approx_addresses"),
        )
    )
    return fill_missing_counts(
        trailing_counts, "run_date", date_range(first_run, last_run, "day")
    )
