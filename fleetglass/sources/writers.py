"""Parquet writers for unpartitioned, clustered, bucketed and partitioned outputs."""

import math
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from fleetglass.operators.ranking import range_cluster, range_sort
from fleetglass.operators.skew import SALT_COL, HotKeys
from fleetglass.session import (
    fits_one_task,
    map_concurrently,
    estimate_num_partitions,
    create_small_dataframe,
)
from fleetglass.sources import files
from fleetglass.sources.readers import scan_table
from fleetglass.sources.runs import RunStore
from fleetglass.sources.tags import record_write_time


def _require_replaceable(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Raise if overwriting ``path`` would destroy unrelated files or an input of ``df``."""
    spark = df.sparkSession
    if not files.exists(spark, path):
        return
    if not files.is_folder(spark, path):
        raise FileExistsError(f"{path} is a file, not an earlier output")
    names = files.list_names(spark, path)
    allowed_prefixes = (
        "part-",
        "_",
        ".spark",
        *(f"{column}=" for column in partition_by[:1]),
    )
    for name in names:
        if not (name.startswith(allowed_prefixes) or name.endswith(".crc")):
            raise FileExistsError(
                f"{path} holds {name!r}, so it is not an earlier output"
            )
    if names and files.reads_from(df, path):
        raise FileExistsError(f"{path} is an input of the table that would replace it")


def _overwrite(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    mode: str,
    basename: str = "part",
) -> None:
    _require_replaceable(df, path, partition_by)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", mode)
    writer.option("mapreduce.output.basename", basename).partitionBy(
        *partition_by
    ).parquet(path)


def _empty_like(df: DataFrame) -> DataFrame:
    return create_small_dataframe(df.sparkSession, [], df.schema)


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``df``, even if it is empty, and return the written table."""
    _overwrite(df, path, (), "static")
    return scan_table(df.sparkSession, path, df.schema)


def write_with_filename_marker(
    df: DataFrame, path: str, marker: str, partition_by: Sequence[str] = ()
) -> None:
    """Overwrite ``path`` with ``df``, including ``marker`` in each data file name."""
    _overwrite(df, path, partition_by, "static", f"part-{marker}")


def write_clustered(
    df: DataFrame, path: str, keys: Sequence[str], sort_by: Sequence[str] = ()
) -> DataFrame:
    """Write a table sorted by ``keys`` and then ``sort_by``, within and across files.

    Each key's rows go to a single file, except for hot keys, which may span consecutive files.
    """
    return write_parquet(range_cluster(df, keys, sort_by), path)


def write_hash_clustered(
    df: DataFrame,
    path: str,
    keys: Sequence[str],
    sort_by: Sequence[str] = (),
    n: int | None = None,
) -> DataFrame:
    """Write a table hash-partitioned by ``keys``, with each key's rows in one sorted file.

    Only hot keys are salted across files. ``n`` sets the file count; by default Spark chooses it.
    """
    hot_keys = HotKeys(df, keys, 0 if fits_one_task(df) else math.inf)
    salted_df = hot_keys.split(df).withColumn(
        SALT_COL, when(hot_keys.is_hot_itself(), col(SALT_COL))
    )
    shuffled_df = (
        salted_df.repartition(*keys, SALT_COL)
        if n is None
        else salted_df.repartition(n, *keys, SALT_COL)
    )
    return write_parquet(
        shuffled_df.drop(SALT_COL).sortWithinPartitions(*keys, *sort_by), path
    )


def write_bucketed_table(
    df: DataFrame,
    table_name: str,
    path: str,
    keys: Sequence[str],
    buckets: int,
    sort_by: Sequence[str] = (),
) -> DataFrame:
    """Write a bucketed table and register it in the catalog, which records the bucketing.

    Joins and aggregations on ``keys`` then need no shuffle. Each bucket is written and read by one
    task, so this suits tables without hot keys, such as the consolidation output.
    """
    _require_replaceable(df, path)
    writer = (
        df.repartition(buckets, *keys)
        .write.bucketBy(buckets, *keys)
        .sortBy(*keys, *sort_by)
    )
    writer.saveAsTable(table_name, "parquet", "overwrite", path=path)
    return df.sparkSession.table(table_name)


def write_dated_partition(
    df: DataFrame,
    store: RunStore,
    output: str,
    period: Mapping[str, date | str],
    write_fn: Callable[[DataFrame, str], DataFrame] = write_parquet,
) -> DataFrame:
    """Write one date partition, leaving other periods, versions and run modes unchanged."""
    if not period:
        raise ValueError("a dated output needs a period")
    written_df = write_fn(df, store.folder(output, **period))
    record_write_time(df.sparkSession, store.folder(output, **period), store.written_at)
    return written_df


def write_partitioned_without_shuffle(
    df: DataFrame, path: str, partition_by: Sequence[str]
) -> None:
    """Overwrite an entire partitioned table without repartitioning ``df``."""
    _overwrite(df, path, partition_by, "static")
    if not files.list_visible_names(df.sparkSession, path):
        # Empty input creates no partitions, so write an empty file to preserve the schema and tag.
        write_parquet(_empty_like(df), path)


def write_partitioned(
    df: DataFrame, path: str, partition_by: Sequence[str], sort_by: Sequence[str] = ()
) -> None:
    """Like :func:`write_partitioned_without_shuffle`, but range-sort first to balance the tasks."""
    sorted_df = range_sort(df, [*partition_by, *sort_by], estimate_num_partitions(df))
    write_partitioned_without_shuffle(sorted_df, path, partition_by)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Dynamically overwrite the partitions present in ``df``, in a single job.

    Each task writes one file per partition value it holds, so cluster ``df`` by ``partition_by``.
    """
    _overwrite(df, path, partition_by, "dynamic")


def replace_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str], folders: Sequence[str]
) -> None:
    """Overwrite the given partition folders, including those with no rows in ``df``.

    ``folders`` are relative to ``path`` and must cover all rows of ``df``. Each is marked complete,
    as if it had been written separately.
    """
    spark = df.sparkSession
    targets = [files.join(path, folder) for folder in folders]
    old_files = dict(
        zip(targets, map_concurrently(spark, partial(files.list_names, spark), targets))
    )
    overwrite_partitions(df, path, partition_by)

    def finalize_partition(target):
        # File names are unique per job, so an unchanged listing means no rows were written here.
        if files.list_names(spark, target) == old_files[target]:
            write_parquet(_empty_like(df.drop(*partition_by)), target)
        else:
            files.mark_complete(spark, target)

    map_concurrently(spark, finalize_partition, targets)
