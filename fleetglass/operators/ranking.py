"""Skew-aware row numbering and top-N ranking that never require a key or table to fit one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    desc_nulls_last,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from fleetglass.operators.skew import HotKeys, lookup_join, row_salt
from fleetglass.schemas import BIGINT, INT, columns
from fleetglass.session import fits_one_task, create_small_dataframe
from fleetglass.sources.scratch import materialize

Order = Sequence[Column | str]

# ``monotonically_increasing_id`` stores a row's offset within its partition in the low 33 bits.
_ROW_OFFSET_MASK = 2**33 - 1


def range_sort(
    df: DataFrame, order: Order, num_partitions: int | None = None
) -> DataFrame:
    """Sort into balanced range partitions, salting rows so duplicate sort keys cause no skew.

    Spark derives the partition count from the data size unless ``num_partitions`` is given.
    """
    range_args = (
        [*order, "_spread"]
        if num_partitions is None
        else [num_partitions, *order, "_spread"]
    )
    partitioned = df.withColumn("_spread", row_salt(df)).repartitionByRange(*range_args)
    return partitioned.drop("_spread").sortWithinPartitions(*order)


def range_cluster(
    df: DataFrame, keys: Sequence[str], sort_by: Sequence[str] = ()
) -> DataFrame:
    """Range-partition and sort by ``keys``, allowing only hot keys to span multiple partitions."""
    hot_keys = None if fits_one_task(df) else HotKeys(df, keys)
    if not hot_keys:
        return df.repartitionByRange(*keys).sortWithinPartitions(*keys, *sort_by)
    secondary_key = when(hot_keys.is_hot_itself(), struct(*sort_by, row_salt(df)))
    partitioned = df.withColumn("_spread", secondary_key).repartitionByRange(
        *keys, "_spread"
    )
    return partitioned.drop("_spread").sortWithinPartitions(*keys, *sort_by)


def number_rows(df: DataFrame, order: Order, output_col: str = "rn") -> DataFrame:
    """Assign global 1-based row numbers using a range sort and cumulative partition offsets."""
    position_cols = {
        "_range": spark_partition_id(),
        "_place": monotonically_increasing_id().bitwiseAND(_ROW_OFFSET_MASK),
    }
    # Range boundaries are sampled, so materialize the sorted rows before reading them twice.
    sorted_df = materialize(range_sort(df, order).withColumns(position_cols), "sorted")
    sizes = sorted(sorted_df.groupBy("_range").count().collect())
    offset_rows = zip(
        (row["_range"] for row in sizes), accumulate((n for _, n in sizes), initial=1)
    )
    # Safe to broadcast: one row per shuffle partition, regardless of table size.
    offsets = broadcast(
        create_small_dataframe(
            df.sparkSession, offset_rows, columns(_range=INT, _first=BIGINT)
        )
    )
    row_number = col("_first") + col("_place")
    return sorted_df.join(offsets, "_range").select(
        *df.columns, row_number.alias(output_col)
    )


def number_rows_per_key(
    df: DataFrame, keys: Sequence[str], order: Order, output_col: str = "rn"
) -> DataFrame:
    """Assign 1-based row numbers within each key, treating null as a regular key.

    Non-skewed keys use a window function. Hot keys are numbered across many tasks by
    :func:`number_rows` and then offset so that each starts at 1.
    """
    hot_keys = HotKeys(df, keys)
    row_number = (
        F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("bigint")
    )
    if not hot_keys:
        return df.withColumn(output_col, row_number)
    df = materialize(df, "unranked")
    numbered = number_rows(df.filter(hot_keys.is_hot()), [*keys, *order], output_col)
    numbered = numbered.withColumn("_key", struct(*keys))
    key_offsets = numbered.groupBy("_key").agg((F.min(output_col) - 1).alias("_before"))
    hot_ranked = lookup_join(numbered, key_offsets, ["_key"]).select(
        *df.columns, (col(output_col) - col("_before")).alias(output_col)
    )
    return (
        df.filter(~hot_keys.is_hot())
        .withColumn(output_col, row_number)
        .unionByName(hot_ranked)
    )


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Order, n: int, output_col: str = "rn"
) -> DataFrame:
    """Return the top ``n`` rows per key with their 1-based row numbers.

    For small ``n``, Spark's window group limit keeps at most ``n`` rows per key in each task before
    the shuffle, so hot keys add no extra cost.
    """
    if n < 1:
        raise ValueError(f"n must be at least 1, got {n}")
    limit_threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if n <= limit_threshold:
        ranked = df.withColumn(
            output_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        )
    else:
        ranked = number_rows_per_key(df, keys, order, output_col)
    return ranked.filter(col(output_col) <= n).withColumn(
        output_col, col(output_col).cast("int")
    )


def _newest_first(time: str, tiebreak: Sequence[str]) -> Order:
    return [desc_nulls_last(time), *map(asc_nulls_last, tiebreak)]


def rank_by_recency(
    df: DataFrame, keys: Sequence[str], time: str, tiebreak: Sequence[str]
) -> DataFrame:
    """Add a per-key row number ``rn``, ordered by ``time`` descending with nulls last."""
    return number_rows_per_key(df, keys, _newest_first(time, tiebreak))


def latest_n_per_key(
    df: DataFrame, keys: Sequence[str], time: str, tiebreak: Sequence[str], n: int = 10
) -> DataFrame:
    """Return the latest ``n`` rows per key, with ``rn`` as in :func:`rank_by_recency`."""
    return top_n_per_key(df, keys, _newest_first(time, tiebreak), n)
