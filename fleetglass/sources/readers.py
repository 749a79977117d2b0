"""Read Parquet tables in full or by date range.

Date-range reads support tables partitioned by day as ``<date column>=<yyyy-MM-dd>`` and
unpartitioned tables with a date column. Partitions are pruned before their files are listed. For
unpartitioned tables, the date filter is pushed down to the Parquet scan.
"""

from collections import defaultdict
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, lit, when
from pyspark.sql.types import StructField, StructType

from fleetglass.functions.dates import (
    as_date,
    date_literal,
    month_window,
    trailing_window,
)
from fleetglass.functions.numbers import decimal_or_null
from fleetglass.schemas import DATE, DOUBLE, STRING, TABLES
from fleetglass.session import map_concurrently, create_small_dataframe
from fleetglass.sources import files
from fleetglass.sources.runs import run_folder


def _select_in_schema_order(df: DataFrame, schema: StructType) -> DataFrame:
    """Restore the schema's column order, since Spark moves partition columns to the end."""
    return df if df.columns == schema.names else df.select(*schema.names)


def scan_table(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet table with its stored schema or an explicit one. Missing columns are null."""
    if schema is None:
        return spark.read.parquet(path)
    return _select_in_schema_order(spark.read.schema(schema).parquet(path), schema)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table in ``data_dir``."""
    return files.join(data_dir, f"{name}.parquet")


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from ``data_dir`` using its declared schema."""
    return scan_table(spark, table_path(data_dir, name), TABLES[name])


def scan_folders(
    spark: SparkSession, path: str, partitions: Sequence[str], schema: StructType
) -> DataFrame:
    """Read partition directories relative to ``path``. The result is empty if none are given."""
    if not partitions:
        return create_small_dataframe(spark, [], schema)
    reader = spark.read.schema(schema).option("basePath", path)
    return _select_in_schema_order(
        reader.parquet(*(files.join(path, name) for name in partitions)), schema
    )


def _list_date_partitions(
    spark: SparkSession, path: str, date_column: str, start: date, end: date
) -> list[str] | None:
    """List existing partitions in a date range, or return ``None`` if not partitioned by date."""
    names = files.list_visible_names(spark, path)
    partitions = [name for name in names if name.startswith(f"{date_column}=")]
    if not partitions and (names or not files.is_folder(spark, path)):
        return None
    return [
        name
        for name in partitions
        if f"{date_column}={start}" <= name <= f"{date_column}={end}"
    ]


def _filter_date_range(
    df: DataFrame, date_column: str, start: date, end: date
) -> DataFrame:
    return df.filter(col(date_column).between(date_literal(start), date_literal(end)))


def scan_sparse_range(
    spark: SparkSession,
    path: str,
    schema: StructType,
    date_column: str,
    start: date,
    end: date,
) -> DataFrame:
    """Read rows dated from ``start`` to ``end`` inclusive, skipping missing days."""
    partitions = _list_date_partitions(spark, path, date_column, start, end)
    if partitions is None:
        return _filter_date_range(
            scan_table(spark, path, schema), date_column, start, end
        )
    return scan_folders(spark, path, partitions, schema)


def scan_trailing_days(
    spark: SparkSession,
    path: str,
    schema: StructType,
    date_column: str,
    run_date: date | str | None = None,
    lookback: int = 30,
) -> DataFrame:
    """Read the day before ``run_date`` (default today, UTC) and the preceding ``lookback`` days."""
    start, end = trailing_window(as_date(run_date), lookback)
    return scan_sparse_range(spark, path, schema, date_column, start, end)


def scan_previous_day(
    spark: SparkSession,
    path: str,
    schema: StructType,
    date_column: str,
    run_date: date | str | None = None,
) -> DataFrame:
    """Read the day before ``run_date`` (default today, UTC)."""
    return scan_trailing_days(spark, path, schema, date_column, run_date, lookback=0)


def _get_raw_and_cast_columns(
    df: DataFrame, field: StructField
) -> tuple[Column, Column]:
    source_field = next(
        (f for f in df.schema if f.name.lower() == field.name.lower()), None
    )
    raw_col = lit(None) if source_field is None else df[source_field.name]
    if source_field is not None and (source_field.dataType, field.dataType) == (
        STRING,
        DOUBLE,
    ):
        return raw_col, decimal_or_null(raw_col)
    return raw_col, raw_col.try_cast(field.dataType)


def conform_to_schema(
    df: DataFrame, schema: StructType, lost: str | None = None
) -> DataFrame:
    """Cast ``df`` to ``schema`` by column name. Missing columns and failed casts become null.

    A string is cast to double only if it is a finite decimal number. If ``lost`` is set, an array
    column with that name lists the columns that failed to cast in each row.
    """
    if df.schema == schema and lost is None:
        return df
    column_pairs = {
        field.name: _get_raw_and_cast_columns(df, field) for field in schema
    }
    select_exprs = [
        cast_col.alias(name) for name, (_, cast_col) in column_pairs.items()
    ]
    if lost:
        failed_casts = (
            when(raw_col.isNotNull() & cast_col.isNull(), name)
            for name, (raw_col, cast_col) in column_pairs.items()
        )
        select_exprs.append(array_compact(array(*failed_casts)).alias(lost))
    return df.select(*select_exprs)


def _scan_mixed_schema_partitions(
    spark: SparkSession,
    path: str,
    partitions: Sequence[str],
    schema: StructType,
    date_column: str,
    lost: str | None = None,
) -> DataFrame:
    """Read date partitions and conform them to ``schema``, skipping those without data files.

    Files in a partition share a schema, which is read from one Parquet footer. Partitions with the
    same schema are scanned together, so the query plan grows with the number of distinct schemas
    rather than the number of dates.
    """

    def read_partition_fields(partition: str) -> tuple[StructField, ...] | None:
        if not files.list_visible_names(spark, files.join(path, partition)):
            return None
        return tuple(
            scan_table(spark, files.join(path, partition)).drop(date_column).schema
        )

    partitions_by_schema = defaultdict(list)
    for partition, fields in zip(
        partitions, map_concurrently(spark, read_partition_fields, partitions)
    ):
        if fields is not None:
            partitions_by_schema[fields].append(partition)
    dfs = [
        scan_folders(
            spark, path, partition_group, StructType([*fields]).add(date_column, DATE)
        )
        for fields, partition_group in partitions_by_schema.items()
    ]
    conformed_dfs = (
        conform_to_schema(df, schema, lost)
        for df in dfs or [create_small_dataframe(spark, [], schema)]
    )
    return reduce(DataFrame.union, conformed_dfs)


def scan_conformed(
    spark: SparkSession,
    path: str,
    schema: StructType,
    date_column: str,
    start: date = date.min,
    end: date = date.max,
) -> DataFrame:
    """Read a date range like :func:`scan_sparse_range`, handling schema drift across snapshots."""
    partitions = _list_date_partitions(spark, path, date_column, start, end)
    if partitions is None:
        return _filter_date_range(
            conform_to_schema(scan_table(spark, path), schema), date_column, start, end
        )
    return _scan_mixed_schema_partitions(spark, path, partitions, schema, date_column)


def scan_month_lookback(
    spark: SparkSession,
    path: str,
    schema: StructType,
    date_column: str,
    end_date: date | str,
    months: int = 6,
) -> DataFrame:
    """Read all snapshots in the range spanned by the ``months`` month-ends before ``end_date``."""
    start, end = month_window(as_date(end_date), months)
    return scan_conformed(spark, path, schema, date_column, start, end)


def scan_versioned_view(
    spark: SparkSession,
    path: str,
    schema: StructType,
    version: str,
    run_mode: str,
    start: date | str,
    end: date | str,
    lost: str | None = None,
) -> DataFrame:
    """Read a date range of a dataset partitioned as ``version=.../run_mode=.../snapshot_date=...``.

    The result has the columns and types of ``schema`` plus ``snapshot_date``, regardless of each
    daily partition's schema. See :func:`conform_to_schema` for the casting rules and ``lost``.
    """
    run_path = run_folder(path, version, run_mode)
    if not files.is_folder(spark, path):
        raise FileNotFoundError(f"there is no dataset folder at {path}")
    partitions = _list_date_partitions(
        spark, run_path, "snapshot_date", as_date(start), as_date(end)
    )
    output_schema = StructType([*schema]).add("snapshot_date", DATE)
    return _scan_mixed_schema_partitions(
        spark, run_path, partitions or [], output_schema, "snapshot_date", lost
    )
