"""Tests that streaming jobs produce the same results after a mid-batch failure and restart."""

from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from fleetglass.operators import regression
from fleetglass.operators.counting import count_and_last_seen
from fleetglass.operators.regression import LinearModel
from fleetglass.plans.governance import erase_from_all_tables
from fleetglass.queries import streams_sql
from fleetglass.schemas import (
    DEVICE_ACTIVITY,
    DOUBLE,
    FEATURES,
    TRAINING_EXAMPLES,
    columns,
)
from fleetglass.session import create_small_dataframe
from fleetglass.sources.csv_files import well_formed_rows
from fleetglass.sources.models import RegisteredModel
from fleetglass.sources.readers import load_table
from fleetglass.sources.runs import RunStore
from fleetglass.sources.stored_table import find_tables
from fleetglass.sources.tags import DEVICE_DATA
from fleetglass.streaming import activity
from fleetglass.streaming.erasure import ErasureAwareStore
from fleetglass.streaming.micro_batches import read_parquet_stream, read_text_stream
from fleetglass.streaming.models import CsvLineScorer, start_refit
from fleetglass.streaming.private_counts import DailyPrivateCountPublisher
from fleetglass.streaming.replay import split_at_times, split_evenly
from tests.support import assert_matches_sql, assert_same_rows, rows_of, run_sql


@pytest.fixture
def tables(data_dirs):
    return data_dirs["awkward"]


@pytest.fixture
def in_order(spark, tables):
    cutoffs = ["2020-02-29 13:20", "2020-03-04"]
    return split_at_times(
        load_table(spark, tables, "device_activity"), "received_at", cutoffs
    )


@pytest.fixture
def shuffled(spark, tables):
    return split_evenly(
        load_table(spark, tables, "device_activity"), ["received_at", "app_name"], 3
    )


@pytest.fixture
def deliver(spark, tmp_path_factory):
    """Return a helper that appends one batch per feed at a time and yields the input streams."""

    def stream_batches(*feeds):
        input_dirs = [str(tmp_path_factory.mktemp("inbox")) for _ in feeds]
        for batches in zip(*feeds):
            for input_dir, df in zip(input_dirs, batches):
                df.write.mode("append").parquet(input_dir)
            yield [
                read_parquet_stream(spark, path, df.schema)
                for path, df in zip(input_dirs, batches)
            ]

    return stream_batches


@pytest.fixture
def replay_with_a_stop(deliver, monkeypatch):
    """Restart a job after each input batch, failing each query once after its second batch."""
    failed_schemas = set()
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, handler):
        def process_then_fail(batch_df, batch_id):
            handler(batch_df, batch_id)
            if batch_id == 1 and tuple(batch_df.columns) not in failed_schemas:
                failed_schemas.add(tuple(batch_df.columns))
                raise OSError("stopped on purpose")

        return original_foreach_batch(writer, process_then_fail)

    def await_success(queries):
        errors = []
        for query in queries if isinstance(queries, list) else [queries]:
            try:
                query.awaitTermination()
            except StreamingQueryException as error:
                errors.append(str(error))
        assert all("stopped on purpose" in error for error in errors)
        return not errors

    def run(start_job, *feeds):
        for streams in deliver(*feeds):
            assert await_success(start_job(*streams)) or await_success(
                start_job(*streams)
            )
        assert failed_schemas

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
    return run


def test_extract_writes_each_row_exactly_once(
    spark, tables, shuffled, replay_with_a_stop, tmp_path
):
    def make_job():
        return activity.StreamingActivityExtractor(
            spark, RunStore(str(tmp_path), "prod")
        )

    replay_with_a_stop(lambda stream: make_job().start(stream), shuffled)
    assert_matches_sql(make_job().read(), tables, streams_sql.ALL_DAILY_EXTRACTS)
    (stored_table,) = find_tables(spark, str(tmp_path)).values()
    assert (stored_table.tag, stored_table.partition_by[:3]) == (
        DEVICE_DATA,
        ["version", "run_mode", "event_date"],
    )


def test_recent_networks_keep_full_counts(
    spark, tables, shuffled, replay_with_a_stop, tmp_path
):
    def make_job():
        return activity.RecentNetworksUpdater(spark, str(tmp_path))

    replay_with_a_stop(lambda stream: make_job().start(stream), shuffled)
    assert_matches_sql(make_job().read(), tables, streams_sql.CURRENT_NETWORKS)


def events(spark, time, *devices):
    rows = [
        (device, "10.0.0.1", time, None, time, 6, time.date()) for device in devices
    ]
    return create_small_dataframe(spark, rows, DEVICE_ACTIVITY)


def test_erased_device_history_is_not_restored(spark, deliver, tmp_path):
    job = activity.RecentNetworksUpdater(spark, f"{tmp_path}/job")
    earlier_time = datetime(2020, 3, 1)
    feed = deliver(
        [
            events(spark, datetime(2020, 3, 9), *"ddddde"),
            events(spark, earlier_time, *"de"),
        ]
    )
    job.start(*next(feed)).awaitTermination()
    erase_from_all_tables(
        spark,
        f"{tmp_path}/job",
        spark.sql("SELECT 'd' AS device_id"),
        f"{tmp_path}/audit",
    )
    job.start(*next(feed)).awaitTermination()
    current_df = job.read().select("device_id", "cnt", "client_time")
    assert rows_of(current_df) == [
        ("d", 1, earlier_time),
        ("e", 2, datetime(2020, 3, 9)),
    ]


def test_on_time_events_are_counted_regardless_of_arrival_order(
    spark, deliver, tmp_path
):
    job = activity.SubnetHourlyAggregator(spark, str(tmp_path))
    batch_specs = [(10, "a"), (10, "a"), (5, "abcde")]
    for streams in deliver(
        [
            events(spark, datetime(2020, 3, day), *devices)
            for day, devices in batch_specs
        ]
    ):
        for query in job.start(*streams):
            query.awaitTermination()
    assert [row[-1] for row in rows_of(job.read())] == [5, 2]


def test_outlier_timestamps_do_not_finalize_days_and_late_rows_are_retained(
    spark, deliver, tmp_path
):
    job = DailyPrivateCountPublisher(
        spark, str(tmp_path), date(2020, 3, 1), date(2020, 3, 1), epsilon=1e9
    )
    batches = [
        events(spark, datetime(2037, 1, 1), "x").union(
            events(spark, datetime(2021, 1, 1), "y")
        ),
        events(spark, datetime(2020, 3, 1), *"abc"),
        events(spark, datetime(2020, 3, 4), "a"),
        events(spark, datetime(2020, 3, 1), "late"),
    ]
    for streams in deliver(batches):
        job.start(*streams).awaitTermination()
    assert rows_of(job.read()) == [(date(2020, 3, 1), 3)]
    assert rows_of(job.read_missed().select("device_id", "batch")) == [("late", 3)]
    assert find_tables(spark, str(tmp_path))["missed"].tag == DEVICE_DATA


def test_every_row_is_aggregated_or_quarantined(
    spark, tables, shuffled, replay_with_a_stop, tmp_path
):
    def make_job():
        return activity.SubnetHourlyAggregator(spark, str(tmp_path))

    replay_with_a_stop(lambda stream: make_job().start(stream), shuffled)
    assert_matches_sql(
        make_job().read(), tables, streams_sql.ON_TIME_EVENTS_PER_SUBNET_AND_HOUR
    )
    quarantined_sql = """
    FROM device_activity
    WHERE coalesce(abs(epoch_us(client_time) - epoch_us(received_at)) > 86400000000, true)"""
    assert_matches_sql(
        make_job().read_untimely().drop("batch"), tables, quarantined_sql
    )


def test_flagged_device_tracker_counts_each_row_once(
    spark, tables, shuffled, replay_with_a_stop, tmp_path
):
    def make_job():
        return activity.FlaggedDeviceTracker(
            spark, str(tmp_path), load_table(spark, tables, "device_scores")
        )

    replay_with_a_stop(lambda stream: make_job().start(stream), shuffled)
    assert_matches_sql(make_job().read(), tables, streams_sql.FLAGGED_DEVICE_ACTIVITY)


def test_erasure_requests_delete_existing_rows_and_block_new_rows(
    spark, tables, shuffled, replay_with_a_stop, tmp_path
):
    requests_df = load_table(spark, tables, "erasure_requests")
    request_batches = [requests_df.limit(0), requests_df, requests_df.limit(0)]
    replay_with_a_stop(
        lambda *streams: ErasureAwareStore(spark, str(tmp_path)).start(*streams),
        shuffled,
        request_batches,
    )
    stored_df = spark.read.parquet(f"{tmp_path}/activity")
    assert_matches_sql(
        count_and_last_seen(stored_df, ["device_id"], "client_time"),
        tables,
        streams_sql.DEVICES_AFTER_ERASURE,
    )


def test_daily_counts_are_exact_with_negligible_noise(
    spark, tables, in_order, replay_with_a_stop, tmp_path
):
    def make_job():
        return DailyPrivateCountPublisher(
            spark, str(tmp_path), date(2020, 1, 1), date(2020, 6, 1), epsilon=1e9
        )

    replay_with_a_stop(lambda stream: make_job().start(stream), in_order)
    make_job().finish()
    expected_sql = """
    SELECT event_date, count(DISTINCT device_id) FROM device_activity
    WHERE device_id NOTNULL AND received_at < event_date + INTERVAL 72 HOUR GROUP BY ALL"""
    assert_same_rows(
        make_job().read().filter("priv_devices <> 0"), run_sql(tables, expected_sql)
    )
    assert make_job().read().count() == 153


def test_daily_count_is_published_once_when_finalized(spark, deliver, tmp_path):
    def make_job():
        return DailyPrivateCountPublisher(
            spark, str(tmp_path), date(2020, 3, 1), date(2020, 3, 9), epsilon=1e-6
        )

    def make_batch(time):
        return create_small_dataframe(
            spark, [("d", None, None, None, time, 6, time.date())], DEVICE_ACTIVITY
        )

    published = []
    arrival_times = [datetime(2020, 3, 4, 23, 59, 59), datetime(2020, 3, 5)]
    for streams in deliver(map(make_batch, arrival_times)):
        make_job().start(*streams).awaitTermination()
        published.append(rows_of(make_job().read()))
    for _ in "12":
        make_job().finish()
        published.append(rows_of(make_job().read()))
    assert published == [published[-1][:days] for days in (1, 2, 9, 9)]


def test_refit_trains_on_each_line_once(spark, tables, replay_with_a_stop, tmp_path):
    def start_job(stream):
        return start_refit(
            stream,
            TRAINING_EXAMPLES,
            RegisteredModel(spark, str(tmp_path), "m"),
            f"{tmp_path}/checkpoint",
        )

    lines_df = load_table(spark, tables, "training_lines")
    replay_with_a_stop(start_job, split_evenly(lines_df, ["line_no"], 3))
    saved_model = RegisteredModel(spark, str(tmp_path), "m")
    batch_model = regression.fit_linear(
        well_formed_rows(lines_df, TRAINING_EXAMPLES), FEATURES
    )
    assert (saved_model.latest_version, saved_model.load().n) == (3, batch_model.n)
    assert saved_model.load().coefficients == pytest.approx(batch_model.coefficients)
    with pytest.raises(ValueError, match="not saved by the job"):
        start_refit(lines_df, TRAINING_EXAMPLES, saved_model, f"{tmp_path}/another")


def test_text_files_are_scored_as_they_arrive(spark, tmp_path):
    model = RegisteredModel(spark, str(tmp_path), "m")
    model.save(LinearModel(["x"], [2.0], 1.0, n=9))
    job = CsvLineScorer(
        spark, f"{tmp_path}/job", model, columns(x=DOUBLE, target=DOUBLE)
    )
    (tmp_path / "inbox").mkdir()
    # Synthetic CSV lines, two of which cannot be scored.
    for name, text in {
        "a.csv": "x,target\n1,\n,5\n",
        "b.csv": "x,target\n2,7\n3,?\n",
    }.items():
        (tmp_path / "inbox" / name).write_text(text)
        lines_df = read_text_stream(spark, f"{tmp_path}/inbox")
        for query in job.start(lines_df, interval="1 second"):
            query.processAllAvailable()
            query.stop()
    assert rows_of(job.read()) == [("a.csv", "1,", 3), ("b.csv", "2,7", 5)]
    assert rows_of(job.read_unscored()) == [("a.csv", ",5"), ("b.csv", "3,?")]
