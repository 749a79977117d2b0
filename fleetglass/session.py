"""Helpers for SparkSession creation, configuration and concurrent job execution."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

# Keys with at most this many rows are never split, regardless of their share of the table.
HOT_KEY_MIN_ROWS = "spark.fleetglass.hotKeyMinRows"
# Number of graph edges each task holds in memory.
EDGES_PER_TASK = "spark.fleetglass.edgesPerTask"
_DEFAULTS = {HOT_KEY_MIN_ROWS: 50_000, EDGES_PER_TASK: 500_000}

# The last three settings reduce per-job overhead: Python call sites are not sent with every
# expression, and generated code is compiled once and reused across queries and streams.
_SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_CONCURRENT_JOBS = 8
_STORED_BYTES_PER_PARTITION = 16 * 2**20


def get_session(
    app_name: str = "fleetglass", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, in UTC by default. Master and sizing are left to ``spark-submit``."""
    merged_settings = {**_SESSION_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )


def get_setting(spark: SparkSession, key: str) -> int:
    """Return the session's value for a fleetglass setting, or its default if unset."""
    return int(spark.conf.get(key, str(_DEFAULTS[key])))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def temporarily(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _estimated_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def will_be_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the auto-broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return threshold >= 0 and _estimated_bytes(df) <= threshold


def fits_one_task(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size fits in a single input partition."""
    max_bytes = (
        df.sparkSession._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    return _estimated_bytes(df) <= max_bytes


def estimate_num_partitions(*dfs: DataFrame) -> int:
    """Estimate a partition count from input size and core count, for cases AQE cannot tune."""
    spark = dfs[0].sparkSession
    partitions_by_size = sum(map(_estimated_bytes, dfs)) // _STORED_BYTES_PER_PARTITION
    return min(
        get_shuffle_partitions(spark),
        max(spark.sparkContext.defaultParallelism, partitions_by_size),
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame (e.g. model terms) via Arrow, so reads need no Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` on the items concurrently, so straggler tasks don't leave the cluster idle.

    Jobs inherit the caller's job group and scheduler pool. Exceptions are raised only after all
    submitted jobs have finished.
    """
    with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
