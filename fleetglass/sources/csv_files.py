"""Ingest CSV files that have a header and one record per line.

Spark's CSV reader pads short lines and accepts ``NaN`` or ``1d`` as numbers. Files are therefore
read as text and validated against a strict grammar, and malformed lines are quarantined verbatim.
Columns are resolved by name from each file's own header.
"""

import logging
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    from_csv,
    isnotnull,
    lit,
    posexplode,
    when,
)
from pyspark.sql.types import DataType, StructType

from fleetglass.functions.numbers import DECIMAL, is_finite
from fleetglass.operators.columns import compute_once
from fleetglass.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    DOUBLE,
    FILE_LINES,
    INT,
    STRING,
    columns,
)
from fleetglass.session import map_concurrently
from fleetglass.sources import csv_headers, files
from fleetglass.sources.readers import scan_table
from fleetglass.sources.tags import Tag, with_tag
from fleetglass.sources.writers import write_parquet

log = logging.getLogger(__name__)

FIELDS_COLUMN = "_fields"
WELL_FORMED_COLUMN = "_well_formed"
_OVERFLOW_COLUMN = "_overflow"
# Malformed lines cannot be attributed to a data subject, so those with personal data expire instead.
QUARANTINE_DAYS = 7

_INTEGER_PATTERN = r"[+-]?\d++"
_TEXT_PATTERN = r'"(?:[^"]++|"")*+"|[^,"]*+'
# Value regex for each non-string type, narrowest type first.
VALUE_PATTERNS = {
    INT: _INTEGER_PATTERN,
    BIGINT: _INTEGER_PATTERN,
    DOUBLE: DECIMAL,
    BOOLEAN: "(?i:true|false)",
    DATE: r"\d{4}-\d\d-\d\d",
}
# Field regexes by type: the full grammar, and a fast path for values that need no further checks.
_FIELD_PATTERNS = {
    data_type: f'(?:{pattern}|"(?:{pattern})?")?'
    for data_type, pattern in VALUE_PATTERNS.items()
} | {STRING: _TEXT_PATTERN}
_SIMPLE_FIELD_PATTERNS = {
    INT: r"\d{1,9}",
    BIGINT: r"\d{1,18}",
    DOUBLE: r"-?\d{1,99}(?:\.\d+)?",
    BOOLEAN: VALUE_PATTERNS[BOOLEAN],
    DATE: r"[12]\d{3}-(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])",
    STRING: r'[^,"]++',
}
_FIELDS_PER_GROUP = 32


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    unnamed: str = "row_id",
) -> DataFrame:
    """Read clean CSV files with headers using Spark's reader, inferring the schema if omitted.

    If the first column has no name, it is named ``unnamed``. A malformed line fails the job.
    """
    df = spark.read.csv(
        path, schema, header=True, inferSchema=schema is None, mode="FAILFAST"
    )
    return df.withColumnRenamed("_c0", unnamed)


def _is_parquet_path(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _read_text_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    return spark.read.text(paths).select(
        "_metadata.file_name", col("value").alias("line")
    )


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every line of a delivery into ``file_name`` and ``line`` columns.

    ``path`` points to either text files or a ``.parquet`` landing table of raw lines. The landing
    table also has a ``line_no`` column.
    """
    if _is_parquet_path(path):
        return scan_table(spark, path, FILE_LINES)
    return _read_text_lines(spark, [path])


def _matches_field_patterns(patterns: Sequence[str]) -> Column:
    """Check that a line has exactly one matching field per pattern.

    Java's regex engine is recursive. Atomic groups unwind the stack, which prevents a stack
    overflow on wide schemas.
    """
    fields = [
        *(f"(?:{pattern})," for pattern in patterns[:-1]),
        rf"(?:{patterns[-1]})\z",
    ]
    starts = range(0, len(fields), _FIELDS_PER_GROUP)
    groups = ("".join(fields[start : start + _FIELDS_PER_GROUP]) for start in starts)
    return col("line").rlike(r"\A" + "".join(f"(?>{group})" for group in groups))


def _matches_schema(schema: StructType, patterns: Mapping[DataType, str]) -> Column:
    for field in schema:
        if field.dataType not in patterns:
            raise TypeError(
                f"column {field.name!r} cannot be read as {field.dataType.simpleString()}"
            )
    return _matches_field_patterns([patterns[field.dataType] for field in schema])


def _is_header(names: Sequence[str]) -> Column:
    name_patterns = (re.escape(name).replace("_", "[^,]") for name in names)
    has_any_name = col("line").rlike(r'[^," ]')
    return (
        _matches_field_patterns(
            [f'[" ]*+(?i:{pattern})?[" ]*+' for pattern in name_patterns]
        )
        & has_any_name
    )


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse each line, adding a typed ``FIELDS_COLUMN`` struct and a ``WELL_FORMED_COLUMN`` flag.

    A line is well formed if it is not a header and has one comma-separated field per column. Each
    field may be double-quoted and must be either empty (parsed as null) or an unpadded value of the
    column's type. Numbers must be finite and within their type's range.
    """
    # A line that matches the grammar can only fail on overflow, an infinite double or an invalid date.
    options = {"columnNameOfCorruptRecord": _OVERFLOW_COLUMN, "escape": '"'}
    parsed_fields = from_csv(
        "line", f"{schema.toDDL()}, {_OVERFLOW_COLUMN} STRING", options
    )
    matches_grammar = _matches_schema(schema, _SIMPLE_FIELD_PATTERNS) | _matches_schema(
        schema, _FIELD_PATTERNS
    )
    if any(field.dataType == STRING for field in schema):
        matches_grammar &= ~_is_header(schema.names)
    well_formed = (
        isnotnull(FIELDS_COLUMN) & col(FIELDS_COLUMN)[_OVERFLOW_COLUMN].isNull()
    )
    if abs_exprs := [
        f"abs({FIELDS_COLUMN}.`{field.name}`)"
        for field in schema
        if field.dataType == DOUBLE
    ]:
        well_formed &= is_finite(expr(f"greatest(0D, {', '.join(abs_exprs)})"))
    return compute_once(
        lines, FIELDS_COLUMN, when(matches_grammar, parsed_fields)
    ).withColumn(WELL_FORMED_COLUMN, well_formed)


def well_formed_rows(lines: DataFrame, schema: StructType, *keep: str) -> DataFrame:
    """Return well-formed lines as typed columns, preceded by the ``keep`` columns of ``lines``."""
    return (
        parse_lines(lines, schema)
        .filter(WELL_FORMED_COLUMN)
        .select(*keep, f"{FIELDS_COLUMN}.*")
        .drop(_OVERFLOW_COLUMN)
    )


def filter_suspect_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Return non-header lines that fail the fast-path check and may be malformed or incomplete."""
    return lines.filter(
        ~_matches_schema(schema, _SIMPLE_FIELD_PATTERNS) & ~_is_header(schema.names)
    )


def malformed_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Return the malformed lines, excluding headers."""
    parsed_df = parse_lines(filter_suspect_lines(lines, schema), schema)
    return parsed_df.filter(~col(WELL_FORMED_COLUMN)).select(*lines.columns)


def _infer_column_type(type_counts: Counter[DataType]) -> DataType:
    """Return the most common type, counting all numbers as the narrowest type that fits them all."""
    numeric_type = next(
        (data_type for data_type in (DOUBLE, BIGINT) if type_counts[data_type]), INT
    )
    numeric_counts = {
        numeric_type: type_counts[INT] + type_counts[BIGINT] + type_counts[DOUBLE]
    }
    candidate_counts = numeric_counts | {
        data_type: type_counts[data_type] for data_type in (BOOLEAN, DATE, STRING)
    }
    return max(candidate_counts, key=candidate_counts.get)


class CsvDelivery:
    """A batch of CSV files at a path accepted by :func:`scan_lines`. Headers are read once."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    @cached_property
    def _first_lines(self) -> DataFrame:
        if not _is_parquet_path(self._path):
            return csv_headers.read_headers(self._spark, self._path)
        first_lines_df = scan_lines(self._spark, self._path).filter(col("line_no") == 1)
        return first_lines_df.select("file_name", "line").toDF("file", "header")

    @cached_property
    def _headers(self) -> list[str]:
        return csv_headers.distinct_headers(self._first_lines)

    def column_names(self, unnamed: str = "row_id") -> list[str]:
        """Return the column names from the most common header."""
        if not self._headers:
            raise ValueError(f"there is no header line in {self._path}")
        return csv_headers.column_names(self._headers[0], unnamed)

    def _lines_under(self, headers: list[str]) -> DataFrame:
        files_df = self._first_lines.filter(col("header").isin(headers)).select("file")
        if _is_parquet_path(self._path):
            return scan_lines(self._spark, self._path).join(
                files_df.toDF("file_name"), "file_name"
            )
        return _read_text_lines(
            self._spark, [files.uri_to_path(row.file) for row in files_df.collect()]
        )

    def _read(
        self, schema: StructType, parse: Callable[[DataFrame, StructType], DataFrame]
    ) -> DataFrame:
        """Parse files grouped by column order, raising if a header does not match the schema.

        A file that starts with a data record or an empty line is treated as headerless and assumed
        to follow the schema's column order.
        """
        headers_by_order = defaultdict(list)
        for header in self._headers:
            if re.search(r"[^\W\d]", re.sub(DECIMAL, "", header)):
                headers_by_order[
                    tuple(csv_headers.resolve_column_order(header, schema.names))
                ].append(header)
            else:
                headers_by_order[tuple(schema.names)].append(header)
        if headers_by_order.keys() <= {tuple(schema.names)}:
            return parse(scan_lines(self._spark, self._path), schema)
        parsed_dfs = (
            parse(
                self._lines_under(headers), StructType([schema[name] for name in order])
            )
            for order, headers in headers_by_order.items()
        )
        return reduce(
            DataFrame.unionByName, parsed_dfs, parse(self._headless_lines(), schema)
        )

    def _headless_lines(self) -> DataFrame:
        """Return lines from files whose first line is missing from the landing table."""
        lines = scan_lines(self._spark, self._path)
        if not _is_parquet_path(self._path):
            return lines.limit(0)
        return lines.join(
            self._first_lines.toDF("file_name", "header"), "file_name", "left_anti"
        )

    def rows(self, schema: StructType) -> DataFrame:
        """Return the well-formed lines as typed rows."""
        return self._read(schema, well_formed_rows)

    def infer_schema(self, unnamed: str = "row_id") -> StructType:
        """Infer each column's type (int, bigint, double, boolean, date or string) from all files."""
        string_schema = columns(**dict.fromkeys(self.column_names(unnamed), STRING))
        values_df = (
            self.rows(string_schema)
            .select(posexplode(array("*")).alias("place", "text"))
            .dropna()
        )
        text = col("text")
        data_types = [*VALUE_PATTERNS, STRING]
        type_matches = (
            when(
                text.rlike(rf"\A{pattern}\z") & text.try_cast(data_type).isNotNull(),
                type_index,
            )
            for type_index, (data_type, pattern) in enumerate(VALUE_PATTERNS.items())
        )
        counts_df = values_df.groupBy(
            "place", coalesce(*type_matches, lit(len(VALUE_PATTERNS)))
        ).count()
        type_counts = defaultdict(Counter)
        for column_index, type_index, count in counts_df.collect():
            type_counts[column_index][data_types[type_index]] = count
        return columns(
            **{
                name: _infer_column_type(type_counts[i])
                for i, name in enumerate(string_schema.names)
            }
        )

    def ingest(
        self,
        schema: StructType,
        output_path: str,
        quarantine_path: str | None = None,
        tag: Tag | None = None,
    ) -> "Ingested":
        """Write well-formed lines to a typed table and quarantine the rest, excluding headers."""
        malformed_df = self._read(schema, malformed_lines)
        return store_with_quarantine(
            self.rows(schema), malformed_df, output_path, quarantine_path, tag
        )


@dataclass(frozen=True)
class Ingested:
    """The output and quarantine tables of an ingested delivery, with their row counts."""

    table: DataFrame
    rows: int
    quarantine: DataFrame
    malformed_lines: int


def store_with_quarantine(
    valid_df: DataFrame,
    malformed_df: DataFrame,
    output_path: str,
    quarantine_path: str | None,
    tag: Tag | None,
) -> Ingested:
    """Write a delivery's valid rows and malformed lines, overwriting any previous output.

    ``quarantine_path`` defaults to ``output_path`` with a ``_quarantine`` suffix.
    """
    quarantine_path = quarantine_path or f"{output_path.rstrip('/')}_quarantine"
    if tag:
        valid_df = with_tag(valid_df, tag)
        malformed_df = with_tag(
            malformed_df, Tag(f"damaged {tag.category}", expiry_days=QUARANTINE_DAYS)
        )

    def write_and_count(df_and_path):
        df, path = df_and_path
        observation = Observation()
        return (
            write_parquet(df.observe(observation, F.count("*").alias("n")), path),
            observation.get["n"],
        )

    writes = [(valid_df, output_path), (malformed_df, quarantine_path)]
    (output_df, row_count), (quarantine_df, malformed_count) = map_concurrently(
        valid_df.sparkSession, write_and_count, writes
    )
    log.info(
        "Loaded %d rows into %s; %d malformed are in %s",
        row_count,
        output_path,
        malformed_count,
        quarantine_path,
    )
    return Ingested(output_df, row_count, quarantine_df, malformed_count)
