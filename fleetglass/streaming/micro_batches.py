"""Helpers for reading file streams and starting streaming queries.

Every job accepts a trigger ``interval`` such as ``"1 minute"`` and then runs until stopped. Without
one, it processes the available data and exits, which suits scheduled runs.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from threading import RLock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from fleetglass.session import temporarily

_QUERY_START_LOCK = RLock()


def read_parquet_stream(
    spark: SparkSession,
    input_path: str,
    schema: StructType,
    max_files: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders, at most ``max_files`` per batch."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(input_path)


def read_text_stream(spark: SparkSession, input_path: str) -> DataFrame:
    """Stream text files from a folder as ``file_name`` and ``line`` columns."""
    return spark.readStream.text(input_path).select(
        "_metadata.file_name", col("value").alias("line")
    )


@contextmanager
def starting_with(spark: SparkSession, conf: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override the Spark config. Queries started in the block keep a copy of it."""
    with _QUERY_START_LOCK, temporarily(spark, conf):
        yield


def start_writer(
    writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query with the given checkpoint location and trigger interval."""
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def for_each_batch(
    stream_df: DataFrame,
    batch_fn: Callable[[DataFrame, int], object],
    checkpoint: str,
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``batch_fn`` per batch, replaying an interrupted one on restart."""
    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(batch_fn)
    return start_writer(writer, checkpoint, interval)
