"""Tests for telemetry job orchestration: reruns, failures, restarts and late-arriving data."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fleetglass.plans import telemetry, workflow
from fleetglass.plans.telemetry import ACTIVITY, MONTHLY, NETWORKS
from fleetglass.plans.upkeep import CurrentEnrichment, DeviceAddresses
from fleetglass.queries.telemetry_sql import ADDRESS_COUNTS
from fleetglass.schemas import RUN_TRACKER
from fleetglass.session import create_small_dataframe
from fleetglass.sources.readers import load_table, table_path
from fleetglass.sources.runs import RunStore, RunTracker
from fleetglass.sources.stored_table import find_tables
from fleetglass.sources.tags import DEVICE_OUTPUT
from fleetglass.streaming.replay import split_evenly
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    list_parquet_files,
    rows_of,
)

MARCH, APRIL = date(2020, 3, 1), date(2020, 4, 1)


@pytest.fixture
def flow(spark, data_dirs, tmp_path):
    sources = (
        table_path(data_dirs["awkward"], name)
        for name in ("device_activity", "monthly_snapshots")
    )
    return workflow.TelemetryWorkflow(spark, *sources, RunStore(str(tmp_path), "prod"))


def attempts(flow):
    attempts_df = (
        RunTracker(flow.spark, flow.store, "month").attempts().orderBy("finished_at")
    )
    return [(row.job_name, row.attempt, row.status) for row in attempts_df.collect()]


def inject_transient_failures(monkeypatch, job_name, times):
    job = getattr(telemetry, job_name)
    failures = [OSError("storage is down")] * times

    def run_flaky_job(*args):
        if failures:
            raise failures.pop()
        return job(*args)

    monkeypatch.setattr(telemetry, job_name, run_flaky_job)


def test_run_writes_three_sorted_tagged_outputs_once(spark, flow, tmp_path):
    assert set(flow.run(MARCH)) == {
        (MARCH, ACTIVITY),
        (MARCH, MONTHLY),
        (MARCH, NETWORKS),
    }
    output_files = list_parquet_files(tmp_path)
    assert {str(file.parent.relative_to(tmp_path)) for file in output_files} == {
        "activity/version=V1/run_mode=Prod/event_date=2020-02-29",
        "monthly/version=V1/run_mode=Prod/first_month=2019-09/last_month=2020-02",
        "networks/version=V1/run_mode=Prod/run_date=2020-03-01",
    }
    for file in output_files:
        devices = pq.ParquetFile(file).read()["device_id"].drop_null().to_pylist()
        assert devices == sorted(devices)
    tables = find_tables(spark, str(tmp_path))
    assert [table.tag for table in tables.values()] == [DEVICE_OUTPUT] * 3
    assert flow.run(MARCH) == {}
    assert list_parquet_files(tmp_path) == output_files


def test_rerun_overwrites_only_its_own_partition_even_when_empty(
    spark, flow, data_dirs
):
    other_stores = [
        RunStore(flow.store.root, "TEST"),
        RunStore(flow.store.root, "Prod", "V2"),
    ]
    other_outputs = [
        telemetry.run_activity_extract(spark, flow.activity_source, store, MARCH)
        for store in other_stores
    ]
    other_outputs.append(
        telemetry.run_activity_extract(spark, flow.activity_source, flow.store, APRIL)
    )
    rows_before = list(map(rows_of, other_outputs))
    assert not telemetry.run_activity_extract(
        spark, flow.activity_source, flow.store, MARCH
    ).isEmpty()
    empty_source = table_path(data_dirs["empty"], "device_activity")
    assert telemetry.run_activity_extract(
        spark, empty_source, flow.store, MARCH
    ).isEmpty()
    assert telemetry.run_consolidation(spark, flow.store, MARCH).isEmpty()
    assert list(map(rows_of, other_outputs)) == rows_before


def test_consolidation_requires_complete_extract(spark, flow):
    with pytest.raises(FileNotFoundError, match="missing or incomplete"):
        telemetry.run_consolidation(spark, flow.store, MARCH)
    telemetry.run_activity_extract(spark, flow.activity_source, flow.store, MARCH)
    Path(flow.store.folder(ACTIVITY, event_date="2020-02-29"), "_SUCCESS").unlink()
    with pytest.raises(FileNotFoundError, match="missing or incomplete"):
        telemetry.run_consolidation(spark, flow.store, MARCH)


def test_failed_job_is_retried_three_times(flow, monkeypatch):
    inject_transient_failures(monkeypatch, "run_consolidation", times=3)
    flow.run(MARCH)
    failures = [("consolidate", attempt, "failed") for attempt in (1, 2, 3)]
    assert attempts(flow) == [
        ("extract", 1, "succeeded"),
        *failures,
        ("consolidate", 4, "succeeded"),
    ]


def test_failed_extract_blocks_downstream_jobs_until_resumed(
    spark, flow, monkeypatch, tmp_path
):
    inject_transient_failures(monkeypatch, "run_monthly_extract", times=4)
    with pytest.raises(OSError, match="storage is down"):
        flow.resume(MARCH, APRIL)
    assert attempts(flow) == [
        ("extract", attempt, "failed") for attempt in (1, 2, 3, 4)
    ]
    assert not (tmp_path / NETWORKS).exists()
    # Simulate a partial file left by an interrupted write.
    Path(
        flow.store.folder(ACTIVITY, event_date="2020-02-29"), "part-cut.parquet"
    ).write_text("PAR1")
    summary = workflow.summarize_outputs(spark, flow.resume(MARCH, APRIL)).collect()
    assert len(summary) == 6
    assert all(row.row_count >= row.device_count > 0 for row in summary)
    assert workflow.summarize_outputs(spark, flow.resume(MARCH, APRIL)).isEmpty()


def test_resume_skips_externally_completed_jobs(spark, flow, tmp_path):
    telemetry.run_activity_extract(spark, flow.activity_source, flow.store, MARCH)
    files_before = list_parquet_files(tmp_path / ACTIVITY)
    history = [
        (MARCH, "month", "extract", "V1", "Prod", 1, "succeeded", None),
        (MARCH, "month", "consolidate", "V1", "PPE", 1, "succeeded", None),
        (MARCH, "month", "consolidate", "V1", "Prod", 1, "running", None),
    ]
    sources = flow.activity_source, flow.snapshot_source
    flow_with_history = workflow.TelemetryWorkflow(
        spark, *sources, flow.store, create_small_dataframe(spark, history, RUN_TRACKER)
    )
    assert list(flow_with_history.resume(MARCH, "2020-03-31")) == [(MARCH, NETWORKS)]
    assert list_parquet_files(tmp_path / ACTIVITY) == files_before


def test_backfill_matches_daily_runs_and_is_idempotent(spark, flow, tmp_path):
    first_day_with_rows = date(2020, 1, 21)
    assert len(flow.backfill("2020-01-19", first_day_with_rows)) == 3
    files_before = list_parquet_files(tmp_path / ACTIVITY)
    assert flow.backfill("2020-01-19", "2020-01-22") == [date(2020, 1, 22)]
    assert flow.backfill("2020-01-19", "2020-01-22") == []
    assert list_parquet_files(tmp_path / ACTIVITY)[: len(files_before)] == files_before
    assert telemetry.run_consolidation(spark, flow.store, "2020-01-19").isEmpty()
    daily_store = RunStore(flow.store.root, "test")
    telemetry.run_activity_extract(
        spark, flow.activity_source, daily_store, first_day_with_rows
    )
    assert_same_rows(
        *(
            telemetry.run_consolidation(spark, store, first_day_with_rows)
            for store in (daily_store, flow.store)
        )
    )


def test_monthly_backfill_leaves_only_consolidation_pending(flow, tmp_path):
    assert flow.backfill(MARCH, "2020-04-30", "month") == [MARCH, APRIL]
    assert len({file.parent for file in list_parquet_files(tmp_path / MONTHLY)}) == 2
    assert list(flow.resume(MARCH, APRIL)) == [(MARCH, NETWORKS), (APRIL, NETWORKS)]


def test_refresh_rewrites_only_partitions_with_new_rows(spark, flow, tmp_path):
    activity_df = spark.read.parquet(flow.activity_source)
    workflow.rerun_late_days(activity_df, flow.store, None, "2020-02-05")
    files_before = list_parquet_files(tmp_path)
    rerun_days = workflow.rerun_late_days(
        activity_df, flow.store, "2020-02-05", "2020-02-06"
    )
    changed_files = set(files_before).symmetric_difference(list_parquet_files(tmp_path))
    assert {file.parent.name for file in changed_files} == {
        f"event_date={day}" for day in rerun_days
    }
    assert set(files_before) - changed_files
    rows_before = rows_of(workflow.read_daily_extracts(spark, flow.store))
    workflow.rerun_late_days(activity_df, flow.store, "2020-02-05", "2020-02-06")
    assert rows_of(workflow.read_daily_extracts(spark, flow.store)) == rows_before


def test_incremental_address_counts_match_full_aggregation(spark, data_dirs, tmp_path):
    batches = split_evenly(
        load_table(spark, data_dirs["awkward"], "device_activity"), ["event_date"], 3
    )
    for batch_number in (2, 0, 2, 1):
        DeviceAddresses(spark, str(tmp_path)).merge_activity(
            str(batch_number), batches[batch_number]
        )
    assert_matches_sql(
        DeviceAddresses(spark, str(tmp_path)).read(),
        data_dirs["awkward"],
        ADDRESS_COUNTS,
    )


def test_upsert_is_idempotent_across_batch_names(spark, data_dirs, tmp_path):
    enrichment_df = load_table(spark, data_dirs["awkward"], "device_enrichment")
    table = CurrentEnrichment(spark, str(tmp_path))
    table.upsert("first", enrichment_df)
    rows_before = rows_of(table.read())
    table.upsert("again", enrichment_df.filter("snapshot_date < '2020-03-01'"))
    assert rows_of(table.read()) == rows_before
