"""Helpers for building and checking small document DataFrames. All text here is synthetic."""

import random
import string

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from fleetglass.llm.documents import BROADCAST_MAX_ROWS
from fleetglass.schemas import BIGINT, INT, STRING, columns
from fleetglass.session import create_small_dataframe
from tests.support import LARGE_DATA_CONF, assert_same_rows

# Force small corpora through the large-corpus code paths, in many small Arrow batches.
LARGE_CORPUS_CONF = {
    **LARGE_DATA_CONF,
    BROADCAST_MAX_ROWS: -1,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ÄÖÜ İstanbul ΟΔΟΣ ſ K é ́",
    "😀 emoji 👩‍👩‍👧 and\x00nul \x1c\x1f \x85  　 spaces",
    "日本語のテキストには空白がありません。" * 40,
    "it's  we'LL   <|endoftext|> 1234567 ,,,,  \n\n  ",
    "x" * 30_000,
    "long text, again and again. " * 20_000,
]
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lowercase_ascii(text):
    """Lowercase ASCII letters only, treating null as an empty string."""
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def generate_random_words(rng: random.Random, count: int) -> list[str]:
    """Generate ``count`` random words that are very unlikely to repeat."""
    return [
        "".join(rng.choices("bcdfghjklmnpqrstvwxzé", k=rng.randint(5, 8)))
        for _ in range(count)
    ]


def documents(spark, rows):
    """Create a DataFrame of ``(doc_id, text)`` rows with up to three partitions."""
    return create_small_dataframe(
        spark, rows, columns(doc_id=BIGINT, text=STRING)
    ).coalesce(3)


def labels(spark, rows):
    """Create a DataFrame of ``(doc_id, label)`` rows."""
    return create_small_dataframe(spark, rows, columns(doc_id=BIGINT, label=INT))


def with_clashing_columns(df, *names):
    """Add columns with edge-case names, plus ``names`` that an operator uses internally."""
    extra_cols = (
        lit("mine").alias(name) for name in ("a.b", "key", "_key", "count", *names)
    )
    return df.select("*", *extra_cols)


def assert_columns_preserved(result, *names):
    """Assert that the columns added by :func:`with_clashing_columns` are unchanged."""
    table = result.toArrow()
    for name in ("a.b", "key", "_key", "count", *names):
        assert set(table[name].to_pylist()) == {"mine"}


def read_sample_rows(data_dir, table_name):
    """Read a sample table as a list of dictionaries."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def assert_matches_sql(df, data_dir, sql):
    """Assert that ``df`` has the same columns, types and rows as ``sql`` returns in DuckDB.

    The query can reference the ``documents`` and ``benchmark`` tables.
    """
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        actual = df.toArrow()
        expected = pa.table(connection.sql(sql))
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)


def held_out_accuracy(predictions, data_dir, label_col):
    """Return the per-class accuracy on held-out documents for labels 0 and 1."""
    true_labels = {
        row["doc_id"]: row[label_col] for row in read_sample_rows(data_dir, "labels")
    }
    held_out = [row for row in predictions if row.held_out]
    correct_by_label = [
        [row.predicted == n for row in held_out if true_labels.get(row.doc_id) == n]
        for n in (0, 1)
    ]
    return [sum(correct) / len(correct) for correct in correct_by_label]
