"""Queries that run the streaming jobs by replaying a full table in three batches."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fleetglass.operators import regression
from fleetglass.operators.counting import count_and_last_seen
from fleetglass.plans.training import DEFAULT_MODEL_NAME
from fleetglass.queries.example import create_store
from fleetglass.queries.models import create_registered_model
from fleetglass.schemas import (
    BIGINT,
    DOUBLE,
    FEATURES,
    STRING,
    TRAINING_EXAMPLES,
    columns,
)
from fleetglass.session import create_small_dataframe
from fleetglass.sources.readers import load_table
from fleetglass.sources.scratch import create_temp_folder
from fleetglass.streaming import activity
from fleetglass.streaming.erasure import ErasureAwareStore
from fleetglass.streaming.models import CsvLineScorer, start_refit
from fleetglass.streaming.private_counts import DailyPrivateCountPublisher
from fleetglass.streaming.replay import replay, split_at_times, split_evenly

BATCH_BOUNDARIES = ("2020-03-01", "2020-04-01")


def _load_activity_batches(
    spark: SparkSession, data_dir: str, *cols: str
) -> list[DataFrame]:
    activity_df = load_table(spark, data_dir, "device_activity")
    return [
        batch_df.select(*cols)
        for batch_df in split_at_times(activity_df, "received_at", BATCH_BOUNDARIES)
    ]


def _load_training_line_batches(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return split_evenly(
        load_table(spark, data_dir, "training_lines"), ["file_name", "line_no"], 3
    )


def stream_extract_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming activity to its daily extract exactly once."""
    job = activity.StreamingActivityExtractor(spark, create_store(spark))
    replay(job.start, _load_activity_batches(spark, data_dir, "*"))
    return job.read()


def stream_recent_device_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each device's ten most recent IP addresses as activity arrives."""
    job = activity.RecentNetworksUpdater(
        spark, create_temp_folder(spark, "recent-networks")
    )
    replay(
        job.start,
        _load_activity_batches(
            spark, data_dir, "device_id", "client_ip", "client_time"
        ),
    )
    return job.read()


def stream_subnet_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming events per subnet and hour, quarantining late and clock-skewed rows."""
    job = activity.SubnetHourlyAggregator(
        spark, create_temp_folder(spark, "hourly-counts")
    )
    replay(job.start, _load_activity_batches(spark, data_dir, "*"))
    return job.read()


def stream_flagged_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a daily list of the flagged devices seen in incoming activity."""
    scores_df = load_table(spark, data_dir, "device_scores")
    job = activity.FlaggedDeviceTracker(
        spark, create_temp_folder(spark, "sightings"), scores_df
    )
    replay(
        job.start,
        _load_activity_batches(
            spark, data_dir, "device_id", "event_date", "client_time"
        ),
    )
    return job.read()


def stream_erase_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest activity while applying streamed erasure requests, then summarize remaining rows."""
    requests_df = load_table(spark, data_dir, "erasure_requests")
    job = ErasureAwareStore(spark, create_temp_folder(spark, "erasing-store"))
    request_batches = split_at_times(requests_df, "requested_at", BATCH_BOUNDARIES)
    replay(job.start, _load_activity_batches(spark, data_dir, "*"), request_batches)
    return count_and_last_seen(job.read(), ["device_id"], "client_time")


def stream_private_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each day's noisy active device count once, after the day closes."""
    date_range = date(2020, 1, 25), date(2020, 5, 2)
    job = DailyPrivateCountPublisher(
        spark, create_temp_folder(spark, "private-counts"), *date_range
    )
    replay(
        job.start,
        _load_activity_batches(
            spark, data_dir, "device_id", "event_date", "received_at"
        ),
    )
    job.finish()
    return job.read()


def stream_score_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming CSV lines with a saved model fitted on the training rows."""
    model = regression.fit_linear(
        load_table(spark, data_dir, "training_rows"), FEATURES
    )
    if model is None:
        return create_small_dataframe(
            spark, [], columns(file_name=STRING, line_no=BIGINT, prediction=DOUBLE)
        )
    registered_model = create_registered_model(spark, DEFAULT_MODEL_NAME)
    registered_model.save(model)
    job = CsvLineScorer(
        spark, create_temp_folder(spark, "scoring"), registered_model, TRAINING_EXAMPLES
    )
    replay(job.start, _load_training_line_batches(spark, data_dir))
    return job.read()


def stream_refit_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update a saved linear model with each batch of training lines and return its final terms."""
    registered_model = create_registered_model(spark, DEFAULT_MODEL_NAME)
    checkpoint_path = create_temp_folder(spark, "refit")
    start_query = partial(
        start_refit,
        schema=TRAINING_EXAMPLES,
        model=registered_model,
        checkpoint=checkpoint_path,
    )
    replay(start_query, _load_training_line_batches(spark, data_dir))
    return regression.model_terms(
        spark, registered_model.load() if registered_model.latest_version else None
    )
