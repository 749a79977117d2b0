"""Ingest mixed-type CSV files with schema inference and support for multiline quoted fields.

Multiline files are not splittable, so each is read by a single task. For one record per line, the
loader in :mod:`fleetglass.sources.csv_files` splits large files and validates more strictly.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_or, col, isnotnull, isnull, lit, nullif, when

from fleetglass.functions.numbers import DECIMAL, decimal_or_null
from fleetglass.schemas import BIGINT, BOOLEAN, DATE, DOUBLE, STRING, columns
from fleetglass.sources import csv_headers, files
from fleetglass.sources.csv_files import VALUE_PATTERNS, Ingested, store_with_quarantine
from fleetglass.sources.scratch import materialize
from fleetglass.sources.tags import Tag

_CORRUPT_RECORD_COLUMN = "_damaged_record"
_FILE_NAME_COLUMN = "_file_name"
_CSV_OPTIONS = {
    "header": True,
    "multiLine": True,
    "escape": '"',
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
# A column gets the first type that fits all its values, falling back to string. Values with leading
# zeros and very long integers are treated as identifiers, since a numeric cast would lose digits.
_TYPE_PATTERNS = {
    BOOLEAN: VALUE_PATTERNS[BOOLEAN],
    BIGINT: r"[+-]?(?:0|[1-9]\d*+)",
    DOUBLE: rf"(?![+-]?(?:0\d|\d{{16,}}\z)){DECIMAL}",
    DATE: VALUE_PATTERNS[DATE],
}


def _read_raw_records(spark: SparkSession, path: str, unnamed: str) -> DataFrame:
    """Read all records as strings, aligning columns by name regardless of each file's order."""
    headers_df = materialize(csv_headers.read_headers(spark, path), "headers")
    if not (headers := csv_headers.distinct_headers(headers_df)):
        raise ValueError(f"there is no header line in {path}")
    names = csv_headers.column_names(headers[0], unnamed)

    def read_files_with_header(header: str) -> DataFrame:
        schema = columns(
            **dict.fromkeys(
                [
                    *csv_headers.resolve_column_order(header, names),
                    _CORRUPT_RECORD_COLUMN,
                ],
                STRING,
            )
        )
        matching_files = (
            headers_df.filter(col("header") == header).select("file").collect()
        )
        raw_df = spark.read.csv(
            [files.uri_to_path(row.file) for row in matching_files],
            schema,
            **_CSV_OPTIONS,
        )
        value_columns = (nullif(col(name), lit("")).alias(name) for name in names)
        return raw_df.select(
            *value_columns,
            col("_metadata.file_name").alias(_FILE_NAME_COLUMN),
            _CORRUPT_RECORD_COLUMN,
        )

    return reduce(DataFrame.union, map(read_files_with_header, headers))


def _incompatible_types_mask(text: Column) -> Column:
    """Return a bitmask of the candidate types that cannot represent the value."""
    casts = {data_type: text.try_cast(data_type) for data_type in _TYPE_PATTERNS} | {
        DOUBLE: decimal_or_null(text)
    }
    type_matches = (
        text.rlike(rf"\A{_TYPE_PATTERNS[data_type]}\z") & casts[data_type].isNotNull()
        for data_type in _TYPE_PATTERNS
    )
    return sum(
        when(is_match, 0).otherwise(1 << bit)
        for bit, is_match in enumerate(type_matches)
    )


def ingest_mixed_csv(
    spark: SparkSession,
    csv_path: str,
    output_path: str,
    quarantine_path: str | None = None,
    tag: Tag | None = None,
    unnamed: str = "row_id",
) -> Ingested:
    """Load CSV files with headers into one typed table, overwriting any previous output.

    Columns are matched by name, and a file with different columns raises an error. Types are
    inferred from all files. Empty fields become null, and all-null columns remain strings. Records
    with too few or too many fields are quarantined with their file name and raw text.
    """
    raw_df = materialize(_read_raw_records(spark, csv_path, unnamed), "records")
    valid_df = raw_df.filter(isnull(_CORRUPT_RECORD_COLUMN)).drop(
        _FILE_NAME_COLUMN, _CORRUPT_RECORD_COLUMN
    )
    mask_exprs = (
        bit_or(when(isnotnull(name), _incompatible_types_mask(valid_df[name])))
        for name in valid_df.columns
    )

    def cast_to_inferred_type(name: str, incompatible_mask: int | None) -> Column:
        if incompatible_mask is None:
            return valid_df[name]
        compatible_types = (
            data_type
            for bit, data_type in enumerate(_TYPE_PATTERNS)
            if not incompatible_mask >> bit & 1
        )
        return valid_df[name].cast(next(compatible_types, STRING))

    typed_df = valid_df.select(
        *map(cast_to_inferred_type, valid_df.columns, valid_df.agg(*mask_exprs).first())
    )
    malformed_df = (
        raw_df.filter(isnotnull(_CORRUPT_RECORD_COLUMN))
        .select(_FILE_NAME_COLUMN, _CORRUPT_RECORD_COLUMN)
        .toDF("file_name", "line")
    )
    return store_with_quarantine(
        typed_df, malformed_df, output_path, quarantine_path, tag
    )
