"""Queries for telemetry extraction, consolidation and incremental updates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, date_add, lit

from fleetglass.functions.dates import is_in_dates
from fleetglass.operators import counting, ranking
from fleetglass.plans import enrichment, sessions, telemetry, workflow
from fleetglass.plans.upkeep import CurrentEnrichment
from fleetglass.queries.example import (
    LAST_RUN_DATE,
    RUN_DATE,
    create_store,
    create_workflow,
    production_enrichment,
)
from fleetglass.sources.readers import load_table, table_path
from fleetglass.sources.scratch import materialize, create_temp_folder
from fleetglass.sources.tags import DEVICE_OUTPUT, with_tag
from fleetglass.sources.writers import write_clustered


def extract_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the device, IP and timestamp extract for the day before the run date."""
    input_path = table_path(data_dir, "device_activity")
    return telemetry.run_activity_extract(
        spark, input_path, create_store(spark), RUN_DATE
    )


def extract_activity_trailing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a single device, IP and timestamp extract for the 31 days before the run date."""
    input_path = table_path(data_dir, "device_activity")
    return telemetry.run_activity_extract(
        spark, input_path, create_store(spark), RUN_DATE, trailing=True
    )


def extract_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write month, device, account and flags from the last six month-end snapshots."""
    input_path = table_path(data_dir, "monthly_snapshots")
    return telemetry.run_monthly_extract(
        spark, input_path, create_store(spark), RUN_DATE
    )


def recent_device_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 31-day extract, then consolidate it to each device's ten latest IPs and subnets."""
    input_path = table_path(data_dir, "device_activity")
    store = create_store(spark)
    telemetry.run_activity_extract(spark, input_path, store, RUN_DATE, trailing=True)
    return telemetry.run_consolidation(spark, store, RUN_DATE)


def telemetry_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both extracts and the consolidation with retries and tracking; return the networks."""
    networks_df = create_workflow(spark, data_dir).run(RUN_DATE)[
        RUN_DATE, telemetry.NETWORKS
    ]
    return networks_df.select(lit(RUN_DATE).alias("run_date"), "*")


def backfill_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all daily extracts with no successful run in the tracker, in a single job."""
    pipeline = create_workflow(
        spark, data_dir, load_table(spark, data_dir, "run_tracker")
    )
    pipeline.backfill(RUN_DATE, LAST_RUN_DATE, "day")
    run_date_col = date_add("event_date", 1).alias("run_date")
    extracts_df = workflow.read_daily_extracts(spark, pipeline.store)
    return extracts_df.select(run_date_col, *telemetry.EXTRACT_SCHEMA.names)


def rerun_late_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all days, reprocess those with new rows a week later, and compare the row counts."""
    activity_df = load_table(spark, data_dir, "device_activity")
    store = create_store(spark)
    loaded_at = "2020-03-01"
    refreshed_at = "2020-03-08"

    def count_rows_per_day(count_col):
        grouped = workflow.read_daily_extracts(spark, store).groupBy("event_date")
        return grouped.agg(count("*").alias(count_col))

    workflow.rerun_late_days(activity_df, store, None, loaded_at)
    before_df = materialize(count_rows_per_day("rows_before"), "day-counts")
    rewritten_dates = workflow.rerun_late_days(
        activity_df, store, loaded_at, refreshed_at
    )
    comparison_df = before_df.join(
        count_rows_per_day("rows_after"), "event_date", "right"
    ).fillna(0)
    return comparison_df.withColumn(
        "rewritten", is_in_dates("event_date", rewritten_dates)
    )


def upsert_latest_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest enrichment row per device across three batches, loading March last."""
    enrichment_df = production_enrichment(spark, data_dir)
    date_col = col("snapshot_date")
    march_start = date(2020, 3, 1)
    march_end = date(2020, 3, 31)
    batch_filters = {
        "before-march": date_col < march_start,
        "after-march": date_col > march_end,
        "march": date_col.between(march_start, march_end),
    }
    table = CurrentEnrichment(spark, create_temp_folder(spark, "current-enrichment"))
    for batch_name, date_filter in batch_filters.items():
        table.upsert(batch_name, enrichment_df.filter(date_filter))
    return table.read()


def enrich_activity_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each activity row joined to its device's latest enrichment as of the event date."""
    activity_df = load_table(spark, data_dir, "device_activity")
    extract_df = activity_df.select(*telemetry.EXTRACT_SCHEMA.names, "event_date")
    enrichment_df = production_enrichment(spark, data_dir)
    return enrichment.run_enrichment(
        extract_df, enrichment_df, create_temp_folder(spark, "enriched")
    )


def device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all activity sorted by device and time, then sessionize it on gaps over 30 minutes."""
    extract_df = load_table(spark, data_dir, "device_activity").select(
        *telemetry.EXTRACT_SCHEMA.names
    )
    extract_path = create_temp_folder(spark, "extract")
    write_clustered(
        with_tag(extract_df, DEVICE_OUTPUT),
        extract_path,
        ["device_id"],
        ["client_time"],
    )
    return sessions.run_sessions(
        spark, extract_path, create_temp_folder(spark, "sessions")
    )


def count_and_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event count and last-seen time for each device and IP address pair."""
    activity_df = load_table(spark, data_dir, "device_activity")
    return counting.count_and_last_seen(
        activity_df, telemetry.ADDRESS_KEYS, "client_time"
    )


def rank_by_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each device's IP addresses, most recently seen first."""
    addresses_df = count_and_last_seen(spark, data_dir)
    return ranking.rank_by_recency(
        addresses_df, ["device_id"], "client_time", ["client_ip"]
    )


def latest_n_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's ten most recent IP addresses across all dates."""
    return telemetry.latest_addresses(count_and_last_seen(spark, data_dir))
