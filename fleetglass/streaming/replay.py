"""Replay historical data through a streaming job, for example to test it before deployment."""

from collections.abc import Callable, Sequence
from datetime import datetime
from itertools import chain, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, xxhash64
from pyspark.sql.streaming import StreamingQuery

from fleetglass.functions.dates import as_time, time_literal
from fleetglass.session import map_concurrently, estimate_num_partitions
from fleetglass.sources import files
from fleetglass.sources.scratch import create_temp_folder
from fleetglass.streaming.micro_batches import read_parquet_stream, starting_with


def _split_by_range(
    df: DataFrame, value: Column, bounds: Sequence[Column]
) -> list[DataFrame]:
    if not bounds:
        return [df]
    middle = [
        df.filter((value >= low) & (value < high)) for low, high in pairwise(bounds)
    ]
    return [
        df.filter(value.isNull() | (value < bounds[0])),
        *middle,
        df.filter(value >= bounds[-1]),
    ]


def split_at_times(
    df: DataFrame, time: str, bounds: Sequence[datetime | str]
) -> list[DataFrame]:
    """Split ``df`` into batches, starting a new one at each bound. Null times go in the first."""
    return _split_by_range(
        df, col(time), [time_literal(bound) for bound in sorted(map(as_time, bounds))]
    )


def split_evenly(
    df: DataFrame, keys: Sequence[str], num_batches: int
) -> list[DataFrame]:
    """Split ``df`` into ``num_batches`` batches of roughly equal size by hashing ``keys``."""
    bounds = [lit(2**64 * i // num_batches - 2**63) for i in range(1, num_batches)]
    return _split_by_range(df, xxhash64(*keys), bounds)


class _ReplaySource:
    """A file stream source fed by moving staged Parquet batches into its input directory."""

    def __init__(self, batches: Sequence[DataFrame]):
        self._spark = batches[0].sparkSession
        self._waiting = create_temp_folder(self._spark, "deliveries")
        self._inbox = create_temp_folder(self._spark, "inbox")
        self.stream = read_parquet_stream(self._spark, self._inbox, batches[0].schema)

        def stage_batch(batch_index: int) -> None:
            batches[batch_index].write.parquet(
                files.join(self._waiting, str(batch_index))
            )

        map_concurrently(self._spark, stage_batch, range(len(batches)))

    def deliver(self, batch_index: int) -> None:
        """Rename a staged batch into the input directory so the job sees all its files at once."""
        source, target = (
            files.join(folder, str(batch_index))
            for folder in (self._waiting, self._inbox)
        )
        files.move(self._spark, source, target)


def replay(
    start_job: Callable[..., StreamingQuery | Sequence[StreamingQuery]],
    *tables: Sequence[DataFrame]
) -> None:
    """Start a streaming job, feed it each table's batches one at a time, then stop it.

    ``start_job`` is called with one stream per table and an ``interval`` keyword argument.
    """
    steps = list(zip(*tables, strict=True))
    sources = list(map(_ReplaySource, tables))
    shuffle_conf = {
        "spark.sql.shuffle.partitions": estimate_num_partitions(*chain(*tables))
    }
    with starting_with(sources[0].stream.sparkSession, shuffle_conf):
        started = start_job(
            *(source.stream for source in sources), interval="0 seconds"
        )
    queries = [started] if isinstance(started, StreamingQuery) else started
    try:
        for batch_index in range(len(steps)):
            for source in sources:
                source.deliver(batch_index)
            for query in queries:
                query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
