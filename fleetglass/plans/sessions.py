"""Sessionization of device activity.

In an extract sorted by device and time, a session's rows are contiguous. They are pre-aggregated
map-side, so only about one row per session is shuffled. Unsorted input gives the same result but
shuffles more data.
"""

import sys
from collections.abc import Iterator
from datetime import timedelta
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count_distinct,
    monotonically_increasing_id,
    posexplode,
    when,
)

from fleetglass.functions.dates import microseconds
from fleetglass.operators.columns import filter_not_null
from fleetglass.plans.telemetry import EXTRACT_SCHEMA
from fleetglass.sources.readers import scan_table
from fleetglass.sources.scratch import materialize
from fleetglass.sources.tags import DEVICE_OUTPUT, with_tag
from fleetglass.sources.writers import write_parquet

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SESSION_GAP = timedelta(minutes=30)

_PARTIAL_SESSION_SCHEMA = "device_id string, first timestamp_ntz, last timestamp_ntz, cnt long, addresses array<string>"


def _sessionize_batches(
    batches: Iterator[pa.RecordBatch], gap: timedelta
) -> Iterator[pa.RecordBatch]:
    """Merge a device's adjacent, time-ordered rows at most ``gap`` apart into partial sessions."""
    for batch in filter(len, batches):
        device_ids = batch["device_id"]
        timestamps = batch["client_time"].to_numpy()
        deltas = np.diff(timestamps)
        device_changed = pc.not_equal(device_ids[1:], device_ids[:-1]).to_numpy(
            zero_copy_only=False
        )
        is_boundary = (
            device_changed
            | (deltas < np.timedelta64(0))
            | (deltas > np.timedelta64(gap))
        )
        offsets = np.flatnonzero(np.concatenate([[True], is_boundary, [True]]))
        yield pa.record_batch(
            {
                "device_id": device_ids.take(offsets[:-1]),
                "first": timestamps[offsets[:-1]],
                "last": timestamps[offsets[1:] - 1],
                "cnt": np.diff(offsets),
                "addresses": pa.ListArray.from_arrays(
                    offsets.astype(np.int32), batch["client_ip"]
                ),
            }
        )


def device_sessions(extract: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return each device's sessions, numbered oldest first, with event and distinct address counts.

    A session ends after more than ``gap`` of inactivity. Rows with a null device ID or timestamp
    are ignored. Windowing over partial sessions instead of events keeps hot-key partitions small.
    """
    events = filter_not_null(extract, "device_id", "client_time").select(
        *EXTRACT_SCHEMA.names
    )
    preaggregated = events.mapInArrow(
        partial(_sessionize_batches, gap=gap), _PARTIAL_SESSION_SCHEMA
    )
    derived_columns = {
        "run": monotonically_increasing_id(),
        "addresses": array_distinct("addresses"),
    }
    partial_sessions = materialize(preaggregated.withColumns(derived_columns), "runs")

    window = Window.partitionBy("device_id").orderBy("first", "run")
    previous_end = F.max("last").over(window.rowsBetween(Window.unboundedPreceding, -1))
    is_same_session = (
        microseconds(col("first")) - microseconds(previous_end)
        <= gap // timedelta.resolution
    )
    with_start_flag = partial_sessions.withColumn(
        "opens", when(is_same_session, 0).otherwise(1)
    )
    session_numbers = with_start_flag.select(
        "run", F.sum("opens").over(window).alias("session_no")
    )

    # Count each partial session's events only at its first address to avoid double counting.
    exploded = partial_sessions.join(session_numbers, "run").select(
        "*", posexplode("addresses").alias("place", "address")
    )
    return exploded.groupBy("device_id", "session_no").agg(
        F.min("first").alias("session_start"),
        F.max("last").alias("session_end"),
        F.sum(when(col("place") == 0, col("cnt"))).alias("cnt"),
        count_distinct("address").alias("address_count"),
    )


def run_sessions(
    spark: SparkSession,
    extract_path: str,
    output_path: str,
    gap: timedelta = SESSION_GAP,
) -> DataFrame:
    """Sessionize a stored extract and write the result, tagged as expiring device data."""
    sessions = device_sessions(scan_table(spark, extract_path, EXTRACT_SCHEMA), gap)
    return write_parquet(with_tag(sessions, DEVICE_OUTPUT), output_path)
