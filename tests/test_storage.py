"""Tests for date-partitioned reads, clustered writes, tags and incremental merges."""

import tempfile
from collections import Counter
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from fleetglass.operators.regression import LinearModel
from fleetglass.plans import enrichment, telemetry, workflow
from fleetglass.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    DEVICE_ACTIVITY,
    DOUBLE,
    STRING,
    columns,
)
from fleetglass.sources import files, readers, scratch, writers
from fleetglass.sources.journal import Journal
from fleetglass.sources.merged_table import MergedTable
from fleetglass.sources.models import RegisteredModel
from fleetglass.sources.releases import ReleaseStore
from fleetglass.sources.runs import RunStore
from fleetglass.sources.tags import DEVICE_OUTPUT, PRIVATE_RELEASE, get_tag, with_tag
from tests.support import (
    assert_same_rows,
    list_parquet_files,
    get_physical_plan,
    rows_of,
)


@pytest.fixture
def activity(spark, data_dirs):
    return readers.load_table(spark, data_dirs["awkward"], "device_activity")


def read_devices_per_file(folder):
    ids_per_file = (
        pq.read_table(file)["device_id"].to_pylist()
        for file in list_parquet_files(folder)
    )
    return [
        [(device is not None, device) for device in devices] for devices in ids_per_file
    ]


def test_date_scans_prune_partitions(spark, activity, tmp_path):
    writers.write_partitioned(activity, str(tmp_path), ["event_date"])
    # Simulate a corrupt file just outside the date range.
    (tmp_path / "event_date=2020-03-01" / "part-damaged.parquet").write_text(
        "not Parquet"
    )
    trailing_df = readers.scan_trailing_days(
        spark, str(tmp_path), DEVICE_ACTIVITY, "event_date", "2020-03-01"
    )
    assert len({Path(file).parent for file in trailing_df.inputFiles()}) == 31
    assert_same_rows(
        trailing_df, activity.filter("event_date BETWEEN '2020-01-30' AND '2020-02-29'")
    )
    yesterday_df = readers.scan_previous_day(
        spark, str(tmp_path), DEVICE_ACTIVITY, "event_date"
    )
    assert (yesterday_df.count(), yesterday_df.schema) == (0, DEVICE_ACTIVITY)


def test_snapshot_scans_handle_schema_drift(spark, tmp_path):
    select_by_day = {
        "2020-01-31": "1 AS id",
        "2020-02-29": "'2' AS ID, 1 AS flag",
        "2020-03-31": "'x' AS extra, false AS flag, 'junk' AS id",
        "2020-04-30": "4 AS id",
    }
    for day, select_list in select_by_day.items():
        spark.sql(f"SELECT {select_list}").write.parquet(f"{tmp_path}/day={day}")
    (tmp_path / "day=2020-03-15").mkdir()
    (tmp_path / "day=2020-03-15/_SUCCESS").touch()
    schema = columns(day=DATE, id=BIGINT, flag=BOOLEAN)
    df = readers.scan_conformed(spark, str(tmp_path), schema, "day")
    assert df.dtypes == [("day", "date"), ("id", "bigint"), ("flag", "boolean")]
    assert [row[1:] for row in rows_of(df)] == [
        (1, None),
        (2, True),
        (None, False),
        (4, None),
    ]
    lookback_df = readers.scan_month_lookback(
        spark, str(tmp_path), schema, "day", "2020-04-15", months=2
    )
    assert [row[0] for row in rows_of(lookback_df)] == [
        date(2020, 2, 29),
        date(2020, 3, 31),
    ]


def test_empty_view_preserves_columns(spark, tmp_path):
    def scan_view(path, mode):
        return readers.scan_versioned_view(
            spark, path, columns(a=STRING), "V1", mode, "2020-02-01", "2020-02-29"
        )

    assert (
        scan_view(str(tmp_path), "PROD").count(),
        scan_view(str(tmp_path), "ppe").columns,
    ) == (0, ["a", "snapshot_date"])
    with pytest.raises(FileNotFoundError):
        scan_view(f"{tmp_path}/mistyped", "prod")


@pytest.mark.usefixtures("as_if_large")
def test_range_clustered_files_are_sorted_and_balanced(activity, tmp_path):
    writers.write_clustered(activity, str(tmp_path), ["device_id"])
    devices_per_file = read_devices_per_file(tmp_path)
    in_file_order = [device for devices in devices_per_file for device in devices]
    assert in_file_order == sorted(in_file_order)
    assert max(map(len, devices_per_file)) < len(in_file_order) / 4


@pytest.mark.usefixtures("as_if_large")
def test_hash_clustering_splits_only_hot_keys(spark, tmp_path):
    df = spark.range(9000).selectExpr(
        "if(id % 3 = 0, 'hot', concat('d', id % 200)) AS device_id", "id"
    )
    assert_same_rows(writers.write_hash_clustered(df, str(tmp_path), ["device_id"]), df)
    devices_per_file = read_devices_per_file(tmp_path)
    file_keys = [device for devices in devices_per_file for _, device in set(devices)]
    assert all(devices == sorted(devices) for devices in devices_per_file)
    assert {device for device in file_keys if file_keys.count(device) > 1} == {"hot"}


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("job", ["plain", "daily", "trailing", "backfill"])
def test_range_clustering_splits_only_hot_keys(spark, tmp_path, job):
    source = f"{tmp_path}/source"
    store = RunStore(f"{tmp_path}/out", "prod")
    device_expr = "if(id % 3 = 0, 'hot', concat('d', id % 20000)) AS device_id"
    df = spark.range(120_000).selectExpr(
        device_expr, "6 AS view_version", "DATE '2020-02-29' AS event_date"
    )
    df = writers.write_parquet(df, source)
    if job == "plain":
        writers.write_clustered(df, store.root, ["device_id"])
    elif job == "backfill":
        workflow.TelemetryWorkflow(spark, source, "", store).backfill(
            "2020-03-01", "2020-03-01"
        )
    else:
        telemetry.run_activity_extract(
            spark, source, store, "2020-03-01", job == "trailing"
        )
    file_counts = Counter(
        device
        for devices in read_devices_per_file(store.root)
        for _, device in set(devices)
    )
    assert {device for device, n in file_counts.items() if n > 1} == {"hot"}


def test_view_casts_drifted_types_and_migrates_idempotently(spark, tmp_path):
    select_by_day = {
        "2020-02-01": "'10.0' AS build, '1d' AS score",
        "2020-02-03": "19041 AS build, 2D AS score",
    }
    for day, select_list in select_by_day.items():
        folder = f"{tmp_path}/version=V1/run_mode=Prod/snapshot_date={day}"
        spark.sql(f"SELECT 'd' AS device_id, {select_list}").write.parquet(folder)
    schema = columns(device_id=STRING, build=STRING, score=DOUBLE)
    source_files = list_parquet_files(tmp_path)
    view_df = readers.scan_versioned_view(
        spark, str(tmp_path), schema, "V1", "prod", *select_by_day
    )
    assert rows_of(view_df.select("build", "score")) == [("10.0", None), ("19041", 2.0)]
    for _ in "12":
        migrated = enrichment.migrate_view(
            spark, str(tmp_path), schema, "V1", "V3", "prod"
        )
        assert_same_rows(migrated.table, view_df)
    assert migrated.unconverted == {"device_id": 0, "build": 0, "score": 1}
    assert list_parquet_files(tmp_path / "version=V1") == source_files


def test_bucketed_table_groups_without_shuffle(spark, tmp_path):
    df = spark.range(100).selectExpr("id % 10 AS key", "id")
    bucketed_df = writers.write_bucketed_table(
        df, "bucketed", str(tmp_path), ["key"], buckets=4
    )
    assert_same_rows(bucketed_df, df)
    assert "Exchange" not in get_physical_plan(bucketed_df.groupBy("key").count())


def test_partition_files_are_sorted(activity, tmp_path):
    writers.write_partitioned(activity, str(tmp_path), ["view_version"], ["device_id"])
    assert all(
        devices == sorted(devices) for devices in read_devices_per_file(tmp_path)
    )


def test_replaces_listed_partitions_even_without_new_rows(spark, tmp_path):
    writers.write_partitioned(
        spark.range(6).selectExpr("id", "id % 3 AS p"), str(tmp_path), ["p"]
    )
    untouched_files = list_parquet_files(tmp_path / "p=2")
    writers.replace_partitions(
        spark.sql("SELECT 9L AS id, 0 AS p"), str(tmp_path), ["p"], ["p=0", "p=1"]
    )
    assert rows_of(spark.read.parquet(str(tmp_path))) == [(2, 2), (5, 2), (9, 0)]
    assert list_parquet_files(tmp_path / "p=2") == untouched_files


def test_write_rejects_overwriting_non_output_path(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            writers.write_parquet(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_write_rejects_overwriting_its_input(spark, tmp_path):
    stored_df = writers.write_parquet(spark.range(3), f"{tmp_path}/a table")
    with pytest.raises(FileExistsError, match="input"):
        writers.write_parquet(stored_df.filter("id > 0"), f"{tmp_path}/a table/")
    assert stored_df.count() == 3


def test_write_rejects_overwriting_different_partition_layout(spark, tmp_path):
    writers.write_parquet(spark.range(3), f"{tmp_path}/version=V1")
    with pytest.raises(FileExistsError, match="version=V1"):
        writers.write_parquet(spark.range(1), str(tmp_path))


@pytest.mark.parametrize(
    ("run_mode", "version"), [("staging", "V1"), ("prod", "../V1")]
)
def test_run_store_validates_mode_and_version(run_mode, version):
    with pytest.raises(ValueError):
        RunStore("root", run_mode, version)


def test_tags_are_stored_replaced_and_follow_renames(spark, activity, tmp_path):
    tagged_df = with_tag(activity, DEVICE_OUTPUT)
    writers.write_partitioned(
        tagged_df.filter("false"), f"{tmp_path}/empty", ["event_date"]
    )
    assert get_tag(spark.read.parquet(f"{tmp_path}/empty").schema) == DEVICE_OUTPUT
    assert (
        get_tag(tagged_df.withColumnRenamed("device_id", "machine").schema).subject
        == "machine"
    )
    release_df = with_tag(tagged_df.select("event_date", "device_id"), PRIVATE_RELEASE)
    assert get_tag(release_df.schema) == PRIVATE_RELEASE
    assert get_tag(release_df.drop("event_date").schema) is None


def totals(rows):
    return rows.groupBy("id").agg(F.sum("n").alias("n"))


@pytest.mark.parametrize("max_parts", [2, 3])
def test_merge_is_idempotent_with_bounded_part_count(spark, tmp_path, max_parts):
    batch_df = spark.range(2).withColumn("n", lit(1))
    for batch_number in range(1, 11):
        table = MergedTable(spark, str(tmp_path), totals, max_parts=max_parts)
        assert table.merge(f"in/{batch_number}: late", batch_df)
        assert not table.merge("in/1: late", batch_df)
        assert rows_of(table.read()) == [(0, batch_number), (1, batch_number)]
    assert len(list(tmp_path.glob("rows-*"))) <= max_parts + 4


def test_small_batches_are_aggregated_without_rewriting_large_part(spark, tmp_path):
    table = MergedTable(spark, str(tmp_path), totals, max_parts=3)
    table.merge("large", spark.range(50_000).withColumn("n", lit(1)))
    base_files = list_parquet_files(tmp_path)
    for batch_number in range(5):
        table.merge(
            str(batch_number), spark.range(100).selectExpr("0L AS id", "1 AS n")
        )
    assert list_parquet_files(tmp_path / "rows-0") == base_files
    assert {
        pq.read_metadata(file).num_rows
        for file in set(list_parquet_files(tmp_path)) - set(base_files)
    } == {1}
    assert (
        rows_of(table.read_changed(["id"]))
        == rows_of(table.read().filter("n > 1"))
        == [(0, 501)]
    )


def test_journal_lookup_avoids_listing_and_full_scan(spark, tmp_path, monkeypatch):
    journal = Journal(spark, str(tmp_path))
    accessed_paths = []
    for index in range(70):
        assert len(Journal(spark, str(tmp_path))) == index
        journal.add(f"key {index}", {"number": index})
    for name in ("exists", "list_names", "read_text"):
        func = getattr(files, name)
        monkeypatch.setattr(
            files,
            name,
            lambda s, path, func=func: accessed_paths.append(path) or func(s, path),
        )
    reopened = Journal(spark, str(tmp_path))
    assert ("key 3" in reopened, "other" in reopened, reopened[-1]) == (
        True,
        False,
        {"number": 69},
    )
    assert len(accessed_paths) < 20 and str(tmp_path) not in accessed_paths


def test_long_lived_handles_see_external_writes(spark, tmp_path):
    batch_df = spark.range(1).withColumn("n", lit(1))
    tables = [MergedTable(spark, f"{tmp_path}/table", totals) for _ in "12"]
    assert tables[0].merge("a", batch_df)
    assert not tables[1].merge("a", batch_df)
    assert tables[1].merge("b", batch_df)
    assert rows_of(tables[0].read()) == [(0, 2)]

    release_stores = [ReleaseStore(spark, f"{tmp_path}/release") for _ in "12"]
    release_stores[0].publish(batch_df, ["march"], 1.0)
    with pytest.raises(ValueError, match="already been spent"):
        release_stores[1].publish(batch_df, ["march"], 1.0)

    models = [RegisteredModel(spark, str(tmp_path), "model") for _ in "12"]
    assert [model.save(LinearModel(["x"], [1.0], 0.0, n=1)) for model in models] == [
        1,
        2,
    ]
    assert models[0].latest_version == 2


def test_journal_detects_concurrent_writer(spark, tmp_path):
    first, second = (Journal(spark, str(tmp_path)) for _ in "12")
    first.add("a", {})
    with pytest.raises(RuntimeError, match="another job"):
        second.add("b", {})


def test_failed_merge_preserves_previous_state(spark, tmp_path, monkeypatch):
    batch_df = spark.range(1).withColumn("n", lit(1))
    MergedTable(spark, str(tmp_path), totals).merge("first", batch_df)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Journal, "add", lambda *_: 1 / 0)
        MergedTable(spark, str(tmp_path), totals).merge("second", batch_df)
    table = MergedTable(spark, str(tmp_path), totals)
    assert rows_of(table.read()) == [(0, 1)]
    assert table.merge("second", batch_df)
    assert rows_of(table.read()) == [(0, 2)]
    with pytest.raises(FileNotFoundError):
        MergedTable(spark, f"{tmp_path}/new", DataFrame.distinct).read()


def test_source_path_resolves_only_for_untransformed_scan(spark, tmp_path):
    stored_df = writers.write_parquet(spark.range(3), f"{tmp_path}/a table")
    assert files.stored_at(stored_df) == f"file://{tmp_path}/a table"
    computed_dfs = (
        stored_df.filter("id > 0"),
        stored_df.selectExpr("id + 1 AS id"),
        spark.range(3),
    )
    assert set(map(files.stored_at, computed_dfs)) == {None}


def test_scratch_context_removes_only_its_own_folders(spark):
    before = scratch.create_temp_folder(spark, "before")
    with scratch.short_lived():
        inside = scratch.create_temp_folder(spark, "inside")
    after = scratch.create_temp_folder(spark, "after")
    assert [files.exists(spark, path) for path in (before, inside, after)] == [
        True,
        False,
        True,
    ]


def test_checkpoint_dir_is_required_outside_local_mode(tmp_path, monkeypatch):
    def make_fake_session(master):
        checkpoint_dirs = [None]
        context = SimpleNamespace(
            master=master,
            getCheckpointDir=lambda: checkpoint_dirs[-1],
            setCheckpointDir=checkpoint_dirs.append,
        )
        return SimpleNamespace(sparkContext=context, conf={})

    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    assert (
        Path(scratch.get_checkpoint_folder(make_fake_session("local[2]"))).parent
        == tmp_path
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(make_fake_session("yarn"))
