"""Projections, casts, derived columns and row filters. None of these trigger a shuffle."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit

from fleetglass.functions.addresses import ip_anchor, ip_host
from fleetglass.functions.dates import month_label
from fleetglass.functions.numbers import to_double


def require_columns(
    df: DataFrame, names: Sequence[str], table: str = "the table"
) -> None:
    """Raise ``ValueError`` if ``df`` is missing any of the named columns."""
    if missing := [name for name in names if name not in df.columns]:
        raise ValueError(f"{table} lacks the columns {missing}; it has {df.columns}")


def project(df: DataFrame, columns: Mapping[str, Column | str]) -> DataFrame:
    """Select columns using a mapping of output name to source column name or expression."""
    return df.select(
        *(
            (col(src) if isinstance(src, str) else src).alias(dst)
            for dst, src in columns.items()
        )
    )


def compute_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column without letting downstream filters re-evaluate it.

    Catalyst inlines a regular column's expression into every filter that references it, but does
    not inline generator output.
    """
    return df.withColumn(name, explode(array(expr)))


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all of ``columns`` are non-null."""
    for name in columns:
        df = df.filter(col(name).isNotNull())
    return df


def filter_equals(df: DataFrame, values: Mapping[str, Any]) -> DataFrame:
    """Keep rows where each named column equals the given value. Nulls never match."""
    for name, value in values.items():
        df = df.filter(col(name) == lit(value))
    return df


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any column of ``subset`` (default: all columns)."""
    return df.dropna(how="any", subset=None if subset is None else list(subset))


def add_ip_anchor(df: DataFrame, ip_col: str = "client_ip") -> DataFrame:
    """Add ``ip_anchor``, the IP address's /24 subnet number or an error code."""
    return df.withColumn("ip_anchor", ip_anchor(col(ip_col)))


def add_ip_host(df: DataFrame, ip_col: str = "client_ip") -> DataFrame:
    """Add ``ip_host``, the IP address's last octet or an error code."""
    return df.withColumn("ip_host", ip_host(col(ip_col)))


def add_ip_parts(df: DataFrame, ip_col: str = "client_ip") -> DataFrame:
    """Add both ``ip_anchor`` and ``ip_host``."""
    return add_ip_host(add_ip_anchor(df, ip_col), ip_col)


def with_subnet(df: DataFrame, ip_col: str = "client_ip") -> DataFrame:
    """Add the subnet number as ``ip_anchor`` and drop rows without a valid subnet."""
    return compute_once(df, "ip_anchor", ip_anchor(col(ip_col))).filter(
        col("ip_anchor") >= 0
    )


def clean_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast string columns to double, replacing null or unparseable values with 0.0."""
    return df.withColumns({name: to_double(col(name)) for name in columns})


def flags_to_int(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Cast boolean columns (default: all of them) to 0 or 1, preserving nulls."""
    if columns is None:
        columns = [name for name, dtype in df.dtypes if dtype == "boolean"]
    return df.withColumns({name: col(name).cast("int") for name in columns})


def add_month_label(df: DataFrame, date_col: str) -> DataFrame:
    """Add ``month``, the date column formatted as ``yyyy-MM``."""
    return df.withColumn("month", month_label(col(date_col)))
