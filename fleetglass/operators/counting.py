"""Exact counts per group. Map-side partial aggregation means hot keys add no extra cost."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    posexplode,
    sort_array,
    struct,
)

from fleetglass.operators.ranking import number_rows
from fleetglass.session import create_small_dataframe


def count_and_last_seen(df: DataFrame, keys: Sequence[str], time: str) -> DataFrame:
    """Return the row count ``cnt`` and latest ``time`` per group, including null-key groups."""
    return df.groupBy(*keys).agg(count("*").alias("cnt"), F.max(time).alias(time))


def add_up_counts(
    parts: DataFrame, keys: Sequence[str], time: str, *aggs: Column
) -> DataFrame:
    """Merge partial results of :func:`count_and_last_seen`, with optional extra aggregates."""
    return parts.groupBy(*keys).agg(
        F.sum("cnt").alias("cnt"), F.max(time).alias(time), *aggs
    )


def cell_counts(df: DataFrame, keys: Sequence[str], *aggs: Column) -> DataFrame:
    """Return the row count ``cnt`` and any extra aggregates, grouped by ``keys``."""
    return df.groupBy(*keys).agg(count("*").alias("cnt"), *aggs)


def count_subjects(df: DataFrame, keys: Sequence[str], subject_col: str) -> DataFrame:
    """Count rows with a non-null ``subject_col`` as ``cnt``, grouped by ``keys``."""
    return df.groupBy(*keys).agg(count(subject_col).alias("cnt"))


def fill_missing_counts(counts: DataFrame, key: str, values: Iterable) -> DataFrame:
    """Return one row per listed value of ``key``, filling missing counts with zero."""
    keys_df = create_small_dataframe(
        counts.sparkSession, zip(values), counts.select(key).schema
    )
    return keys_df.join(counts, key, "left").fillna(0)


def singleton_cells(counts: DataFrame, count_col: str = "cnt") -> DataFrame:
    """Return single-row groups, whose subject can be re-identified from the grouping attributes."""
    return counts.filter(col(count_col) == 1)


def smallest_cells(counts: DataFrame, keys: Sequence[str], n: int = 20) -> DataFrame:
    """Return the ``n`` smallest groups with their rank ``rn``, breaking ties by ascending keys."""
    smallest = counts.orderBy("cnt", *keys).limit(n)
    collected = smallest.agg(
        sort_array(collect_list(struct("cnt", *keys))).alias("cells")
    )
    ranked = collected.select(posexplode("cells").alias("place", "cell"))
    return ranked.select(
        *(col("cell")[name].alias(name) for name in (*keys, "cnt")),
        (col("place") + 1).alias("rn"),
    )


def rank_cells_by_size(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rank all groups by descending count as ``rn``, breaking ties by ascending keys."""
    return number_rows(counts, [desc("cnt"), *keys])
