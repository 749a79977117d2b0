"""Shared setup for the example queries: the 2020-03-01 production run and the following weeks."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fleetglass.operators.columns import filter_equals
from fleetglass.plans import telemetry
from fleetglass.plans.workflow import TelemetryWorkflow
from fleetglass.schemas import DEVICE_ACTIVITY
from fleetglass.sources.readers import load_table, scan_trailing_days, table_path
from fleetglass.sources.runs import RunStore, normalize_run_mode
from fleetglass.sources.scratch import create_temp_folder

RUN_DATE = date(2020, 3, 1)
LAST_RUN_DATE = date(2020, 5, 3)
VERSION = "V1"
RUN_MODE = "prod"


def create_store(spark: SparkSession) -> RunStore:
    """Create an empty run store for the example version and run mode."""
    return RunStore(create_temp_folder(spark, "store"), RUN_MODE, VERSION)


def create_workflow(
    spark: SparkSession, data_dir: str, history: DataFrame | None = None
) -> TelemetryWorkflow:
    """Create a workflow that reads from ``data_dir`` and writes to an empty run store."""
    sources = (
        table_path(data_dir, name) for name in ("device_activity", "monthly_snapshots")
    )
    return TelemetryWorkflow(spark, *sources, create_store(spark), history)


def trailing_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read activity for the 31 days before the run date, across all view versions."""
    source = table_path(data_dir, "device_activity")
    return scan_trailing_days(spark, source, DEVICE_ACTIVITY, "event_date", RUN_DATE)


def monthly_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the six-month extract for the run date."""
    return telemetry.read_monthly_extract(
        spark, table_path(data_dir, "monthly_snapshots"), RUN_DATE
    )


def production_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all enrichment snapshots for the example version and run mode."""
    filters = {"version": VERSION, "run_mode": normalize_run_mode(RUN_MODE)}
    return filter_equals(load_table(spark, data_dir, "device_enrichment"), filters)
