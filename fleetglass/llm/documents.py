"""Column expressions and join helpers shared by the document operators."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    length,
    lit,
    lower,
    octet_length,
    struct,
    translate,
    when,
    xxhash64,
)

# Broadcast threshold, in rows, for DataFrames with a known count of small, fixed-width rows.
BROADCAST_MAX_ROWS = "spark.fleetglass.llm.broadcastMaxRows"
_BROADCAST_MAX_ROWS_DEFAULT = 500_000


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    # ``lower`` is several times faster and gives the same result for ASCII-only text.
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def document_key() -> Column:
    """Return a non-null join key that distinguishes different texts with the same ``doc_id``."""
    return struct(col("doc_id"), xxhash64(text_or_empty()).alias("text_hash"))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def fits_broadcast(df: DataFrame, n_rows: int) -> bool:
    """Return whether a DataFrame of ``n_rows`` small rows is within the broadcast threshold."""
    limit = df.sparkSession.conf.get(
        BROADCAST_MAX_ROWS, str(_BROADCAST_MAX_ROWS_DEFAULT)
    )
    return n_rows <= int(limit)


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Broadcast ``df`` if :func:`fits_broadcast` allows, to avoid shuffling the other join side."""
    return broadcast(df) if fits_broadcast(df, n_rows) else df


def join_results(docs: DataFrame, results: DataFrame, n_rows: int) -> DataFrame:
    """Left-join ``docs`` to ``results``, which has ``n_rows`` rows and at most one per ``key``.

    ``key`` is a :func:`document_key`. Documents without a result get nulls.
    """
    key_col = unique_column_name(docs, "_key")
    result_cols = [name for name in results.columns if name != "key"]
    keyed = broadcast_if_small(results.withColumnRenamed("key", key_col), n_rows)
    return (
        docs.drop(*result_cols)
        .withColumn(key_col, document_key())
        .join(keyed, key_col, "left")
        .drop(key_col)
    )


def exclude_by_key(docs: DataFrame, keys: DataFrame, n_rows: int) -> DataFrame:
    """Drop documents whose :func:`document_key` is among the ``n_rows`` values of ``keys.key``."""
    key_col = unique_column_name(docs, "_key")
    excluded = broadcast_if_small(keys.select(col("key").alias(key_col)), n_rows)
    return (
        docs.withColumn(key_col, document_key())
        .join(excluded, key_col, "left_anti")
        .drop(key_col)
    )


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column so that downstream filters reuse it instead of recomputing it."""
    return df.withColumn(name, value).withColumn(name, explode(array(name)))
