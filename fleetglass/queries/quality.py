"""Data quality checks for gaps, duplicates, late arrivals, hot keys and mismatches in the feeds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetglass.operators.sketches import find_heavy_hitters
from fleetglass.plans import quality
from fleetglass.queries.example import VERSION
from fleetglass.sources.readers import load_table

FEBRUARY_TO_APRIL = date(2020, 2, 1), date(2020, 4, 30)


def activity_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates, missing values, late rows and malformed IP addresses per day."""
    return quality.activity_quality_report(
        load_table(spark, data_dir, "device_activity")
    )


def view_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which enrichment snapshot dates exist and the latest fallback date for each day."""
    enrichment_df = load_table(spark, data_dir, "device_enrichment")
    return quality.view_gap_report(enrichment_df, *FEBRUARY_TO_APRIL)


def reconcile_monthly_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the snapshots' active flag with observed activity."""
    snapshots_df = load_table(spark, data_dir, "monthly_snapshots")
    activity_df = load_table(spark, data_dir, "device_activity")
    return quality.reconcile_monthly_active(
        snapshots_df.filter(col("snapshot_date").between(*FEBRUARY_TO_APRIL)),
        activity_df.filter(col("event_date").between(*FEBRUARY_TO_APRIL)),
    )


def compare_run_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare pre-production and production enrichment for each day."""
    return quality.compare_run_modes(
        load_table(spark, data_dir, "device_enrichment"), VERSION
    )


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p95 and p99 arrival delay for each day."""
    return quality.arrival_delay(load_table(spark, data_dir, "device_activity"))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the devices and IP addresses that account for at least 0.2% of activity rows."""
    activity_df = load_table(spark, data_dir, "device_activity")
    return find_heavy_hitters(activity_df, ["device_id", "client_ip"], share=0.002)
