"""Erasure and retention jobs. Each works on its own copy and never modifies the source data."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, trunc, xxhash64

from fleetglass.plans import governance
from fleetglass.plans.workflow import TelemetryWorkflow, parse_run_date
from fleetglass.queries.example import RUN_DATE, create_workflow
from fleetglass.session import map_concurrently
from fleetglass.sources import files
from fleetglass.sources.readers import load_table
from fleetglass.sources.scratch import create_temp_folder
from fleetglass.sources.stored_table import StoredTable
from fleetglass.sources.tags import DEVICE_DATA, with_tag
from fleetglass.sources.writers import write_partitioned_without_shuffle

DEVICE_TABLES = (
    "device_activity",
    "monthly_snapshots",
    "device_map",
    "device_scores",
    "device_enrichment",
)
_NUM_DEVICE_PARTITIONS = 8


def _store_tagged_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    root: str,
    partition: Column | None = None,
) -> str:
    """Write a tagged copy of a table, partitioned by ``partition`` (default: device ID hash)."""
    path = files.join(root, name)
    partition = (
        pmod(xxhash64("device_id"), lit(_NUM_DEVICE_PARTITIONS))
        if partition is None
        else partition
    )
    df = with_tag(load_table(spark, data_dir, name), DEVICE_DATA).withColumn(
        "part", partition
    )
    write_partitioned_without_shuffle(df.hint("rebalance", "part"), path, ["part"])
    return path


def apply_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete stored enrichment rows written seven or more days before 2020-05-04."""
    week = trunc(col("written_at").cast("date"), "week")
    path = _store_tagged_table(
        spark, data_dir, "device_enrichment", create_temp_folder(spark, "tables"), week
    )
    table = StoredTable.open(spark, path)
    governance.expire_stored_rows(table, "written_at", as_of="2020-05-04", days=7)
    return table.read().drop("part")


def erase_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete all stored activity rows for devices with an erasure request."""
    path = _store_tagged_table(
        spark, data_dir, "device_activity", create_temp_folder(spark, "tables")
    )
    table = StoredTable.open(spark, path)
    governance.erase_from_table(table, load_table(spark, data_dir, "erasure_requests"))
    return table.read().drop("part")


def erase_subjects_everywhere(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the erasure requests to all five stored device tables and return the audit report."""
    root = create_temp_folder(spark, "tables")
    map_concurrently(
        spark,
        lambda name: _store_tagged_table(spark, data_dir, name, root),
        DEVICE_TABLES,
    )
    requests_df = load_table(spark, data_dir, "erasure_requests")
    return governance.erase_from_all_tables(
        spark, root, requests_df, create_temp_folder(spark, "audit")
    )


def _with_write_time(workflow: TelemetryWorkflow, written_at: str) -> TelemetryWorkflow:
    return replace(workflow, store=replace(workflow.store, written_at=written_at))


def expired_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the telemetry workflow for March and April, and list outputs expired as of 2020-04-02."""
    workflow = create_workflow(spark, data_dir)
    for run_date in ("2020-03-01", "2020-04-01"):
        _with_write_time(workflow, run_date).run(run_date)
    return governance.find_expired_outputs(
        spark, workflow.store.root, "2020-04-02"
    ).drop("written_at")


def expire_workflow_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Execute three monthly runs, rerun the March extracts, and expire outputs as of 2020-05-04."""
    workflow = create_workflow(spark, data_dir)
    write_dates = {
        RUN_DATE: "2020-04-20",
        "2020-04-01": "2020-04-27",
        "2020-05-01": "2020-05-01",
    }
    for run_date, written_at in write_dates.items():
        _with_write_time(workflow, written_at).run(run_date)
    _with_write_time(workflow, "2020-05-02").extract(RUN_DATE)
    return governance.expire_outputs(spark, workflow.store.root, "2020-05-04").select(
        parse_run_date(col("folder")).alias("run_date"),
        col("table_name").alias("output_name"),
        *("written_at", "expired", "rows_before", "rows_after"),
    )
