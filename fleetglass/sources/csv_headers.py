"""Read the header of each file in a CSV delivery and resolve its columns by name."""

import csv
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, struct

# Above this limit, the distinct first lines cannot plausibly be variants of a single header.
_MAX_HEADERS = 10_000


def read_headers(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``header`` of each text ``file``, using only the first split of large files."""
    first_splits_df = spark.read.text(path).filter(
        col("_metadata.file_block_start") == 0
    )
    indexed_df = first_splits_df.select(
        col("_metadata.file_path").alias("file"),
        struct(monotonically_increasing_id(), "value").alias("line"),
    )
    return indexed_df.groupBy("file").agg(F.min("line")["value"].alias("header"))


def distinct_headers(headers_df: DataFrame) -> list[str]:
    """Return the distinct ``header`` values, most frequent first."""
    counts = headers_df.groupBy("header").count().limit(_MAX_HEADERS + 1).collect()
    if len(counts) > _MAX_HEADERS:
        raise ValueError(f"the files have over {_MAX_HEADERS} different headers")
    return [header for header, _ in sorted(counts, key=lambda row: (-row[1], row[0]))]


def parse_column_names(header: str) -> list[str]:
    """Split a header into column names, replacing invalid characters with underscores."""
    return [re.sub(r"\W", "_", name.strip('" ')) for name in next(csv.reader([header]))]


def column_names(header: str, unnamed: str) -> list[str]:
    """Return a header's validated column names, using ``unnamed`` if the first one is empty."""
    first, *rest = parse_column_names(header) or [""]
    names = [first or unnamed, *rest]
    if not header or "" in names or len({name.lower() for name in names}) < len(names):
        raise ValueError(f"the header {header!r} has empty or repeated names")
    return names


def resolve_column_order(header: str, expected: Sequence[str]) -> list[str]:
    """Return the ``expected`` columns in header order. An empty name maps to the first of them."""
    name_lookup = {"": expected[0], **{name.lower(): name for name in expected}}
    resolved = [
        name_lookup.get(name.lower(), "") for name in parse_column_names(header)
    ]
    if sorted(resolved) != sorted(expected):
        raise ValueError(
            f"the header {header!r} does not name the columns {list(expected)}"
        )
    return resolved
