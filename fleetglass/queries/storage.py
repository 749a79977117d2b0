"""Queries that read tables by date and write them in each storage layout."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fleetglass.queries import example
from fleetglass.queries.example import RUN_DATE, RUN_MODE, VERSION
from fleetglass.schemas import (
    DEVICE_ACTIVITY,
    DEVICE_ENRICHMENT,
    MONTHLY_SNAPSHOTS,
    STRING,
    columns,
)
from fleetglass.sources import readers, writers
from fleetglass.sources.readers import load_table, table_path
from fleetglass.sources.scratch import create_temp_folder

FEBRUARY = date(2020, 2, 1), date(2020, 2, 29)
ENRICHMENT_VIEW = columns(
    device_id=STRING, os_build=STRING, score_text=STRING, form_factor=STRING
)


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the device scores using the schema stored in the files."""
    return readers.scan_table(spark, table_path(data_dir, "device_scores"))


def scan_previous_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read activity for the day before the run date."""
    input_path = table_path(data_dir, "device_activity")
    return readers.scan_previous_day(
        spark, input_path, DEVICE_ACTIVITY, "event_date", RUN_DATE
    )


def scan_trailing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read activity for the 31 days before the run date."""
    return example.trailing_activity(spark, data_dir)


def scan_sparse_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read February's enrichment snapshots, skipping missing dates."""
    input_path = table_path(data_dir, "device_enrichment")
    return readers.scan_sparse_range(
        spark, input_path, DEVICE_ENRICHMENT, "snapshot_date", *FEBRUARY
    )


def scan_month_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read snapshots for the six month-ends before the run date and any dates between them."""
    input_path = table_path(data_dir, "monthly_snapshots")
    return readers.scan_month_lookback(
        spark, input_path, MONTHLY_SNAPSHOTS, "snapshot_date", RUN_DATE
    )


def scan_versioned_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write enrichment partitioned by version, run mode and date, then read February via the view."""
    dataset_path = create_temp_folder(spark, "enrichment")
    enrichment_df = load_table(spark, data_dir, "device_enrichment")
    writers.write_partitioned(
        enrichment_df, dataset_path, ["version", "run_mode", "snapshot_date"]
    )
    return readers.scan_versioned_view(
        spark, dataset_path, ENRICHMENT_VIEW, VERSION, RUN_MODE, *FEBRUARY
    )


def write_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training rows to Parquet for a downstream step."""
    training_df = load_table(spark, data_dir, "training_rows")
    return writers.write_parquet(
        training_df, create_temp_folder(spark, "training-rows")
    )


def write_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write activity to evenly sized files, sorted by device and time."""
    activity_df = load_table(spark, data_dir, "device_activity")
    return writers.write_clustered(
        activity_df,
        create_temp_folder(spark, "activity"),
        ["device_id"],
        ["client_time"],
    )


def write_hash_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write snapshots hash-partitioned by device, with each file sorted by device and date."""
    snapshots_df = load_table(spark, data_dir, "monthly_snapshots")
    output_path = create_temp_folder(spark, "snapshots")
    return writers.write_hash_clustered(
        snapshots_df, output_path, ["device_id"], ["snapshot_date"]
    )


def write_dated_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the scores to the partition for the run's version, run mode and date."""
    scores_df = load_table(spark, data_dir, "device_scores")
    store = example.create_store(spark)
    return writers.write_dated_partition(
        scores_df, store, "scores", {"run_date": RUN_DATE}
    )
