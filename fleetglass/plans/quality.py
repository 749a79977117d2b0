"""Data quality reports on feed completeness, validity and cross-feed consistency."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    explode,
    greatest,
    lead,
    least,
    lit,
    percentile_approx,
    row_number,
    trunc,
    when,
)

from fleetglass.functions import addresses
from fleetglass.functions.dates import days_between, month_label, seconds_into_day
from fleetglass.schemas import DEVICE_ACTIVITY
from fleetglass.sources.runs import RUN_MODES

_COMPARED_COLUMNS = ("device_id", "os_build", "score_text", "usage_text")
# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_DELAY_ACCURACY = 4000


def activity_quality_report(activity: DataFrame) -> DataFrame:
    """Count raw activity rows, duplicates, missing values, late rows and invalid IPs per day."""
    deduplicated = activity.groupBy(*DEVICE_ACTIVITY.names).agg(
        count("*").alias("copies")
    )
    ip_error = addresses.ip_problem(col("client_ip"))
    checks = {
        "missing_device": col("device_id").isNull() | (col("device_id") == ""),
        "missing_time": col("client_time").isNull(),
        "late_rows": col("received_at").cast("date") > col("event_date"),
        "ip_missing": col("problem") == addresses.MISSING,
        "ip_wrong_shape": col("problem") == addresses.INVALID_FORMAT,
        "ip_bad_number": col("problem") == addresses.INVALID_OCTET,
    }
    occurrences = col("copies")
    return (
        deduplicated.withColumn("problem", ip_error)
        .groupBy("event_date")
        .agg(
            F.sum(occurrences).alias("row_count"),
            F.sum(occurrences - 1).alias("repeated_rows"),
            *(
                F.sum(when(condition, occurrences).otherwise(0)).alias(name)
                for name, condition in checks.items()
            ),
        )
    )


def arrival_delay(
    activity: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Estimate daily arrival delay percentiles, in seconds from the start of the event date."""
    delay = seconds_into_day(col("received_at"), col("event_date"))
    estimates = percentile_approx(
        delay, [percentile / 100 for percentile in percentiles], _DELAY_ACCURACY
    )
    received = activity.filter(col("received_at").isNotNull())
    daily_stats = received.groupBy("event_date").agg(
        count("*").alias("n"), estimates.alias("delays")
    )
    percentile_columns = (
        col("delays")[i].alias(f"p{percentile}")
        for i, percentile in enumerate(percentiles)
    )
    return daily_stats.select("event_date", "n", *percentile_columns)


def view_gap_report(view: DataFrame, start: date, end: date) -> DataFrame:
    """Report row and device counts and the latest snapshot date per version, run mode and day."""
    group_keys = ["version", "run_mode"]
    stored_date = col("stored_date")
    snapshot_date = col("snapshot_date")
    daily_counts = view.groupBy(*group_keys, snapshot_date.alias("stored_date")).agg(
        count("*").alias("row_count"),
        count_distinct(when(snapshot_date.between(start, end), col("device_id"))).alias(
            "device_count"
        ),
    )
    # Each stored date's range covers the gap after it; the first also extends back to `start`.
    window = Window.partitionBy(*group_keys).orderBy(stored_date)
    range_start = greatest(when(row_number().over(window) > 1, stored_date), lit(start))
    range_end = least(date_sub(lead(stored_date).over(window), 1), lit(end))
    date_ranges = daily_counts.withColumns({"first": range_start, "last": range_end})
    date_spine = date_ranges.withColumn(
        "snapshot_date", explode(days_between(col("first"), col("last")))
    )
    return date_spine.select(
        *group_keys,
        snapshot_date,
        when(snapshot_date == stored_date, col("row_count"))
        .otherwise(0)
        .alias("row_count"),
        when(snapshot_date == stored_date, col("device_count"))
        .otherwise(0)
        .alias("device_count"),
        when(snapshot_date >= stored_date, stored_date).alias("latest_date"),
    )


def reconcile_monthly_active(snapshots: DataFrame, activity: DataFrame) -> DataFrame:
    """Count devices per month by snapshot state and whether they have activity events."""

    def aggregate_by_device_month(df, date_column, *aggregates):
        month = trunc(date_column, "month").alias("month")
        return (
            df.filter(col("device_id").isNotNull())
            .groupBy(month, "device_id")
            .agg(*aggregates)
        )

    is_active = F.max("is_active")
    state = when(is_active, "active").when(~is_active, "inactive").otherwise("unknown")
    snapshot_states = aggregate_by_device_month(
        snapshots, "snapshot_date", state.alias("state")
    )
    event_counts = aggregate_by_device_month(
        activity, "event_date", count("*").alias("events")
    )
    return (
        snapshot_states.join(event_counts, ["month", "device_id"], "full")
        .groupBy(
            "month",
            coalesce("state", lit("absent")).alias("snapshot_state"),
            col("events").isNotNull().alias("has_activity"),
        )
        .agg(
            count("*").alias("devices"),
            coalesce(F.sum("events"), lit(0)).alias("event_count"),
        )
        .withColumn("month", month_label(col("month")))
    )


def compare_run_modes(view: DataFrame, version: str) -> DataFrame:
    """Diff each pre-production day's rows against production, counting duplicates."""
    is_prod, is_ppe = (col("run_mode") == RUN_MODES[mode] for mode in ("prod", "ppe"))
    version_rows = view.filter((col("version") == version) & (is_prod | is_ppe))
    # Broadcast the dates (at most one row per day) to drop production-only days before the shuffle.
    ppe_dates = broadcast(
        version_rows.filter(is_ppe).select("snapshot_date").distinct()
    )
    rows_to_compare = version_rows.join(ppe_dates, "snapshot_date", "left_semi")
    row_counts = rows_to_compare.groupBy("snapshot_date", *_COMPARED_COLUMNS).agg(
        count_if(is_prod).alias("prod"), count_if(is_ppe).alias("ppe")
    )
    prod_count = col("prod")
    ppe_count = col("ppe")
    matching_count = least(prod_count, ppe_count)
    daily_stats = row_counts.groupBy("snapshot_date").agg(
        F.sum(prod_count).alias("prod_rows"),
        F.sum(ppe_count).alias("ppe_rows"),
        F.sum(matching_count).alias("matching_rows"),
        F.sum(prod_count - matching_count).alias("only_prod"),
        F.sum(ppe_count - matching_count).alias("only_ppe"),
        count_distinct(when(prod_count != ppe_count, col("device_id"))).alias(
            "changed_devices"
        ),
    )
    return daily_stats.filter(col("ppe_rows") > 0)
