"""Approximate distinct counts, percentiles and heavy hitters using Spark's mergeable sketches."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    explode,
    expr,
    getbit,
    hll_sketch_agg,
    inline,
    length,
    lit,
    percentile_approx,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from fleetglass.schemas import BIGINT, DOUBLE, INT, columns
from fleetglass.session import create_small_dataframe

# 2**14 registers give a standard error of about 0.8%, and small sets are counted almost exactly.
_REGISTER_BITS = 14
_POINTS_PER_SKETCH = 1000
# Merge sketches in buckets so that no single task has to merge one from every upstream task.
_MERGE_BUCKETS = 256


def distinct_sketch(col_name: str) -> Column:
    """Aggregate a column's non-null values into a HyperLogLog sketch; see ``hll_union_agg``."""
    # Hash the values first: the sketch ignores empty strings, which must be counted here.
    return hll_sketch_agg(
        when(col(col_name).isNotNull(), xxhash64(col_name)), _REGISTER_BITS
    )


def weighted_percentiles(
    df: DataFrame,
    value_col: str,
    weight_col: str,
    percentiles: Sequence[int] = range(1, 100),
) -> DataFrame:
    """Estimate frequency-weighted percentiles of ``value_col``, with the total weight as ``n``.

    Each result is an input value with a rank error of at most ``0.001 * n``. Instead of being
    repeated by its weight, a row is added to one sketch per set bit of that weight. The resulting
    sketches (at most 63) are then combined in proportion to their total weights.
    """
    weight_bits = sequence(lit(0), length(F.bin(weight_col)) - 1)
    exploded = df.filter(col(weight_col) > 0).select(
        value_col, weight_col, explode(weight_bits).alias("bit")
    )
    set_bit_rows = exploded.filter(
        (getbit(weight_col, "bit") == 1) & col(value_col).isNotNull()
    )
    midpoints = ((i + 0.5) / _POINTS_PER_SKETCH for i in range(_POINTS_PER_SKETCH))
    sketch = percentile_approx(
        value_col, expr(f"array({', '.join(f'{q}D' for q in midpoints)})")
    )
    sketches = (
        set_bit_rows.groupBy("bit").agg(F.count("*"), sketch.alias("points")).collect()
    )

    rows = []
    if sketches:
        weights = [count << bit for bit, count, _ in sketches]
        points = np.concatenate([points for _, _, points in sketches])
        order = np.argsort(points)
        cum_weights = np.cumsum(
            np.repeat(np.array(weights, dtype=float), _POINTS_PER_SKETCH)[order]
        )
        indices = np.searchsorted(
            cum_weights, np.array(percentiles) / 100 * cum_weights[-1]
        )
        estimates = points[order][indices].tolist()
        rows = [
            (pct, estimate, sum(weights))
            for pct, estimate in zip(percentiles, estimates)
        ]
    return create_small_dataframe(
        df.sparkSession, rows, columns(pct=INT, **{value_col: DOUBLE}, n=BIGINT)
    )


def find_heavy_hitters(
    df: DataFrame, col_names: Sequence[str], share: float = 0.002
) -> DataFrame:
    """Find each column's non-null values that occur in at least ``share`` of rows, as strings.

    There are no false negatives, values with a frequency below ``share / 2`` are never reported,
    and the error in ``approx_cnt`` is less than ``share / 4`` of the row count. Only fixed-size
    sketches are shuffled.
    """
    if not 0.0001 <= share <= 1:
        raise ValueError(f"share must lie from 0.0001 to 1, got {share}")
    k = lit(math.ceil(8 / share))
    max_items_tracked = lit(math.ceil(24 / share))

    def aggregate_top_k(col_name):
        top_k = call_function(
            "approx_top_k", col(col_name).cast("string"), k, max_items_tracked
        )
        return struct(lit(col_name).alias("column_name"), top_k.alias("found"))

    bucketed = df.select(
        *col_names, pmod(spark_partition_id(), lit(_MERGE_BUCKETS)).alias("_lane")
    )
    sketches = bucketed.groupBy("_lane").agg(
        array(*map(aggregate_top_k, col_names)).alias("sketches")
    )
    candidates = sketches.select(inline("sketches")).select(
        "column_name", inline("found")
    )
    totals = (
        candidates.filter(col("item").isNotNull())
        .groupBy("column_name", col("item").alias("key_value"))
        .agg(F.sum("count").alias("approx_cnt"))
    )
    return totals.filter(
        col("approx_cnt") >= df.agg(F.count("*") * 0.75 * share).scalar()
    )
