"""Test that erasure and retention rewrite the stored files and recover from interruptions."""

from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from fleetglass.functions.dates import utc_now
from fleetglass.plans import governance
from fleetglass.plans.upkeep import DeviceAddresses
from fleetglass.sources import files, stored_table, writers
from fleetglass.sources.runs import RunStore
from fleetglass.sources.stored_table import StoredTable
from fleetglass.sources.tags import DEVICE_DATA, DEVICE_OUTPUT, Tag, with_tag
from tests.support import list_parquet_files, rows_of

ROWS = [
    ("a", 1, "007"),
    ("b", 2, "007"),
    ("a", 3, "x/y %"),
    ("a", 4, None),
    (None, 5, None),
    ("A", 6, "z"),
]
ROWS_AFTER_ERASURE = [row for row in ROWS if row[0] != "a"]


@pytest.fixture
def rows(spark):
    return spark.createDataFrame(ROWS, "machine string, n int, p string").coalesce(1)


@pytest.fixture
def tagged(rows):
    return with_tag(rows, Tag(DEVICE_DATA.category, "machine", 7))


@pytest.fixture
def requests(spark):
    return spark.sql("SELECT explode(array('a', 'a', 'unknown', NULL)) AS device_id")


def read_stored_values(directory, column):
    tables = (pq.ParquetFile(file).read() for file in list_parquet_files(directory))
    return {value for table in tables for value in table[column].to_pylist()}


@pytest.fixture(params=["requests broadcast", "matches broadcast", "shuffled"])
def each_kind_of_join(request, monkeypatch):
    if request.param != "requests broadcast":
        request.getfixturevalue("as_if_large")
    if request.param == "shuffled":
        monkeypatch.setattr(governance, "MAX_BROADCAST_BYTES", 0)


@pytest.mark.usefixtures("each_kind_of_join")
def test_erasure_rewrites_only_affected_partitions(spark, tagged, requests, tmp_path):
    writers.write_partitioned(tagged, f"{tmp_path}/t", ["p"])
    unaffected_files = list_parquet_files(tmp_path / "t/p=z")
    before = StoredTable.open(spark, f"{tmp_path}/t")
    result = governance.erase_from_table(before, requests)
    assert (result.rows_before, result.rows_erased, result.subjects_erased) == (6, 3, 1)
    after = StoredTable.open(spark, f"{tmp_path}/t")
    assert (rows_of(after.read()), after.tag) == (
        rows_of(ROWS_AFTER_ERASURE),
        before.tag,
    )
    assert list_parquet_files(tmp_path / "t/p=z") == unaffected_files
    assert "a" not in read_stored_values(tmp_path, "machine")
    files_before_rerun = list_parquet_files(tmp_path)
    assert governance.erase_from_table(after, requests).rows_erased == 0
    assert list_parquet_files(tmp_path) == files_before_rerun


def test_erasure_rejects_untagged_table(spark, rows, requests, tmp_path):
    writers.write_parquet(rows, f"{tmp_path}/t")
    with pytest.raises(ValueError, match="not tagged"):
        governance.erase_from_table(StoredTable.open(spark, f"{tmp_path}/t"), requests)
    with pytest.raises(FileNotFoundError, match="no table"):
        governance.erase_from_all_tables(
            spark, str(tmp_path), requests, f"{tmp_path}/audit"
        )
    assert rows_of(governance.erase_subjects(rows, requests, "machine")) == rows_of(
        ROWS_AFTER_ERASURE
    )


def test_erasure_discovers_tables_by_tag_including_old_versions(
    spark, rows, tagged, requests, tmp_path
):
    root = tmp_path / "root"
    writers.write_parquet(tagged, f"{root}/deep/down")
    writers.write_parquet(rows, f"{root}/untagged")
    writers.write_parquet(
        with_tag(rows, Tag("other people", "machine")), f"{root}/other"
    )
    events_df = rows.selectExpr(
        "machine AS device_id", "p AS client_ip", "n AS client_time"
    )
    for batch_id in "12":
        DeviceAddresses(spark, f"{root}/addresses").merge_activity(batch_id, events_df)
    audit_df = governance.erase_from_all_tables(
        spark, str(root), requests, f"{tmp_path}/audit"
    )
    table_names = ["addresses/rows-0", "addresses/rows-1", "deep/down"]
    assert rows_of(audit_df) == [(name, 6, 3, 3, 1) for name in table_names]
    assert read_stored_values(root / "addresses", "device_id") == {"b", "A", None}
    assert DeviceAddresses(spark, f"{root}/addresses").read().count() == 3
    assert "a" in read_stored_values(root / "untagged", "machine") & read_stored_values(
        root / "other", "machine"
    )


@pytest.mark.parametrize("drifted", ["n AS added", "CAST(n AS STRING) AS n"])
def test_erasure_preserves_columns_under_schema_drift(
    spark, tagged, requests, tmp_path, drifted
):
    partitions = {
        "v=1": tagged.select("machine", "n"),
        "v=2": tagged.selectExpr("machine", drifted),
    }
    for partition, df in partitions.items():
        writers.write_parquet(df, f"{tmp_path}/root/t/{partition}")
    governance.erase_from_all_tables(
        spark, f"{tmp_path}/root", requests, f"{tmp_path}/audit"
    )
    for partition, df in partitions.items():
        stored_df = spark.read.schema(df.schema).parquet(
            f"{tmp_path}/root/t/{partition}"
        )
        assert rows_of(stored_df) == rows_of(df.filter("machine IS DISTINCT FROM 'a'"))


def test_interrupted_erasure_resumes_without_data_loss(
    spark, tagged, requests, tmp_path, monkeypatch
):
    root = f"{tmp_path}/root"
    audit_path = f"{tmp_path}/audit"
    for name in ("finished", "stopped"):
        writers.write_parquet(tagged, f"{root}/{name}")

    def fail_move_after_delete(spark, source, target, move=files.move):
        if "/stopped/part-" in target:
            raise OSError("stopped")
        move(spark, source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(files, "move", fail_move_after_delete)
        governance.erase_from_all_tables(spark, root, requests, audit_path)
    finished_files = list_parquet_files(f"{root}/finished")
    audit_df = governance.erase_from_all_tables(spark, root, requests, audit_path)
    assert rows_of(audit_df) == [("finished", 6, 3, 3, 1), ("stopped", 6, 3, 3, 1)]
    assert rows_of(spark.read.parquet(f"{root}/stopped")) == rows_of(ROWS_AFTER_ERASURE)
    assert list_parquet_files(f"{root}/finished") == finished_files
    with pytest.raises(ValueError, match="other requests"):
        governance.erase_from_all_tables(
            spark, root, spark.sql("SELECT 'b' AS device_id"), audit_path
        )


def test_repair_restores_missing_table_directory_after_interrupted_rewrite(
    spark, tagged, tmp_path, monkeypatch
):
    table = StoredTable(spark, f"{tmp_path}/t", tagged.schema, [])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(StoredTable, "_publish", lambda *_: 1 / 0)
        table.rewrite([""], tagged)
    assert not (tmp_path / "t").exists()
    restored_tables = stored_table.find_tables(spark, str(tmp_path), repair=True)
    assert rows_of(restored_tables["t"].read()) == rows_of(ROWS)


def test_interrupted_erasure_does_not_overwrite_newer_output(
    spark, tagged, requests, tmp_path, monkeypatch
):
    root = tmp_path / "root"
    audit_path = f"{tmp_path}/audit"
    writers.write_parquet(tagged, f"{root}/t/day=1")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(StoredTable, "_publish", lambda *_: 1 / 0)
        governance.erase_from_all_tables(spark, str(root), requests, audit_path)
    writers.write_parquet(tagged.withColumn("n", tagged.n + 10), f"{root}/t/day=1")
    paths_before = sorted(root.rglob("*"))
    assert (
        governance.find_expired_outputs(spark, str(root), "2999-01-01")
        .first()
        .row_count
        == 6
    )
    assert sorted(root.rglob("*")) == paths_before
    governance.erase_from_all_tables(spark, str(root), requests, audit_path)
    assert read_stored_values(root, "n") == {n + 10 for _, n, _ in ROWS_AFTER_ERASURE}


def test_expiry_uses_write_time_and_keeps_unexpired_partitions(
    spark, tagged, requests, tmp_path
):
    root = tmp_path / "root"
    for day in (1, 2):
        store = RunStore(str(root), "prod", written_at=f"2020-03-0{day}")
        writers.write_dated_partition(tagged, store, "t", {"day": day})
    governance.erase_from_all_tables(spark, str(root), requests, f"{tmp_path}/audit")
    unexpired_files = list_parquet_files(store.folder("t", day=2))

    def run_expiry():
        return rows_of(
            governance.expire_outputs(spark, str(root), "2020-03-08").drop("folder")
        )

    expired = ("t", datetime(2020, 3, 1), True)
    unexpired = ("t", datetime(2020, 3, 2), False, 3, 3)
    assert run_expiry() == [(*expired, 3, 0), unexpired]
    files_before_rerun = list_parquet_files(root)
    assert run_expiry() == [(*expired, 0, 0), unexpired]
    assert (list_parquet_files(root), list_parquet_files(store.folder("t", day=2))) == (
        files_before_rerun,
        unexpired_files,
    )
    assert not read_stored_values(store.folder("t", day=1), "n")


def test_erasure_raises_if_requested_subjects_remain(
    spark, tagged, requests, tmp_path, monkeypatch
):
    writers.write_parquet(tagged, f"{tmp_path}/root/t")
    monkeypatch.setattr(StoredTable, "rewrite", lambda *_: None)
    with pytest.raises(RuntimeError, match="3 of them of requested subjects"):
        governance.erase_from_all_tables(
            spark, f"{tmp_path}/root", requests, f"{tmp_path}/audit"
        )


def test_retention_ends_after_exactly_seven_days(spark, tmp_path):
    times = (
        "'2020-04-01', '2020-04-27', '2020-04-27 00:00:00.000001', '2021-01-01', NULL"
    )
    df = spark.sql(
        f"SELECT posexplode(CAST(array({times}) AS ARRAY<TIMESTAMP_NTZ>)) AS (id, at)"
    )
    writers.write_partitioned(
        df.selectExpr("*", "(id + 1) DIV 2 AS p"), f"{tmp_path}/t", ["p"]
    )
    table = StoredTable.open(spark, f"{tmp_path}/t")
    unaffected_files = list_parquet_files(tmp_path / "t/p=2")
    assert [governance.expire_stored_rows(table, "at", "2020-05-04") for _ in "12"] == [
        2,
        0,
    ]
    assert rows_of(table.read().select("id")) == [(2,), (3,), (4,)]
    assert list_parquet_files(tmp_path / "t/p=2") == unaffected_files


def test_outputs_past_their_tagged_expiry_are_listed(spark, requests, tmp_path):
    writers.write_parquet(
        with_tag(requests, DEVICE_OUTPUT), f"{tmp_path}/expiring/day=1"
    )
    writers.write_parquet(with_tag(requests, DEVICE_DATA), f"{tmp_path}/lasting")
    before_expiry_df, after_expiry_df = (
        governance.find_expired_outputs(
            spark, str(tmp_path), utc_now() + timedelta(days)
        )
        for days in (6, 8)
    )
    assert before_expiry_df.isEmpty()
    assert [
        (row.table_name, row.folder, row.row_count) for row in after_expiry_df.collect()
    ] == [("expiring", "day=1", 4)]
