"""End-to-end tests for every CLI subcommand, from argument parsing to written output."""

import pytest

from fleetglass.cli import main
from fleetglass.queries import telemetry_sql
from tests.support import assert_matches_sql, list_parquet_files


@pytest.fixture
def run(spark, data_dirs, tmp_path):
    def run_command(command):
        main(
            [
                arg.format(data=data_dirs["awkward"], out=tmp_path)
                for arg in command.split()
            ]
        )

    return run_command


ACTIVITY_ARGS = "--activity {data}/device_activity.parquet"
SNAPSHOTS_ARGS = "--snapshots {data}/monthly_snapshots.parquet"
STORE_ARGS = "--store {out}/store --run-mode PPE"


def test_individual_telemetry_and_maintenance_jobs(
    spark, run, data_dirs, tmp_path, capsys
):
    run(
        f"extract-activity {ACTIVITY_ARGS} {STORE_ARGS} --run-date 2020-03-01 --trailing"
    )
    run(
        f"extract-monthly {SNAPSHOTS_ARGS} {STORE_ARGS} --end-date 2020-03-01 --months 2 --version V2"
    )
    run(f"consolidate {STORE_ARGS} --run-date 2020-03-01")
    networks_path = (
        f"{tmp_path}/store/networks/version=V1/run_mode=PPE/run_date=2020-03-01"
    )
    assert_matches_sql(
        spark.read.parquet(networks_path),
        data_dirs["awkward"],
        telemetry_sql.TRAILING_NETWORKS,
    )

    run("list-expired --store {out}/store --as-of 2999-01-01")
    stdout = capsys.readouterr().out
    assert "version=V2/run_mode=PPE/first_month=2020-01/last_month=2020-02" in stdout
    run(
        "erase --store {out}/store --requests {data}/erasure_requests.parquet --audit {out}/audit"
    )
    run(
        "expire --table {out}/store/networks --written-at client_time --as-of 2020-03-01 --days 1"
    )
    remaining_df = spark.read.parquet(networks_path)
    assert not remaining_df.isEmpty()
    assert remaining_df.filter(
        "device_id = 'hot' OR client_time <= '2020-02-29'"
    ).isEmpty()


def test_scheduled_jobs(run, tmp_path):
    run(f"run {ACTIVITY_ARGS} {SNAPSHOTS_ARGS} {STORE_ARGS} --run-date 2020-03-01")
    run(
        f"resume {ACTIVITY_ARGS} {SNAPSHOTS_ARGS} {STORE_ARGS} --start 2020-03-01 --end 2020-04-02"
    )
    run(
        f"backfill {ACTIVITY_ARGS} {SNAPSHOTS_ARGS} {STORE_ARGS} --start 2020-03-02 --end 2020-03-02"
        " --history {data}/run_tracker.parquet"
    )
    partitions = {
        file.parent.name for file in list_parquet_files(tmp_path / "store/activity")
    }
    assert partitions == {
        f"event_date=2020-{day}" for day in ("02-29", "03-01", "03-31")
    }
    run(f"refresh {ACTIVITY_ARGS} {STORE_ARGS} --since 2020-02-01 --as-of 2020-02-02")
    assert partitions < {
        file.parent.name for file in list_parquet_files(tmp_path / "store/activity")
    }


def test_census_jobs(spark, run, tmp_path):
    run("ingest-census --csv {data}/census_lines.parquet --output {out}/people")
    run(
        "private-report --csv {data}/census_lines.parquet --output {out}/report --epsilon 0.5"
    )
    run("release-census --table {out}/people --output {out}/release --keys sex married")
    assert spark.read.parquet(f"{tmp_path}/report/counts-1").columns[-2:] == [
        "cnt",
        "priv_cnt",
    ]
    assert (
        spark.read.parquet(f"{tmp_path}/release/counts-1")
        .filter("sex = 1 AND married = 1")
        .count()
        == 1
    )


def test_training_jobs(spark, run, tmp_path):
    run("preprocess --csv {data}/training_lines.parquet --output {out}/examples")
    run("train --csv {data}/training_lines.parquet --output {out}/run --name price")
    run(
        "score --table {out}/examples --models {out}/run/models --name price --output {out}/scored"
    )
    scored_df = spark.read.parquet(f"{tmp_path}/scored")
    assert scored_df.count() == spark.read.parquet(f"{tmp_path}/examples").count()
    assert scored_df.columns[-1] == "prediction"


def test_example_job_runs_query_by_name(spark, run, data_dirs, tmp_path):
    run(
        "example --query telemetry.count_and_last_seen --data {data} --output {out}/counts"
    )
    output_df = spark.read.parquet(f"{tmp_path}/counts")
    assert_matches_sql(output_df, data_dirs["awkward"], telemetry_sql.ADDRESS_COUNTS)
    with pytest.raises(SystemExit):
        run("example --query telemetry.unknown --data {data} --output {out}/counts")


@pytest.mark.parametrize(
    "wrong", ["--store s", "--store s --run-mode live", f"{STORE_ARGS} --run-date soon"]
)
def test_rejects_invalid_arguments(run, wrong):
    with pytest.raises(SystemExit):
        run(f"consolidate {wrong}")
