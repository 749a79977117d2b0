"""Test helpers for comparing results and inspecting output files."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark import TaskContext

from fleetglass.schemas import TABLES
from fleetglass.session import EDGES_PER_TASK, HOT_KEY_MIN_ROWS

# Force small tables through the large-data code paths, using a session time zone far from UTC.
LARGE_DATA_CONF = {
    HOT_KEY_MIN_ROWS: 20,
    EDGES_PER_TASK: 150,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.files.maxPartitionBytes": 16384,
    "spark.sql.session.timeZone": "America/St_Johns",
}


def run_sql(data_dir, sql):
    """Run a DuckDB query over the tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def _nulls_first_key(value):
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, float(f"{value:.9g}"))
    return (0, 0) if value is None else (1, value)


def rows_of(table):
    """Return the rows of a DataFrame, Arrow table or list as sorted tuples."""
    if hasattr(table, "toArrow"):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(*(column.to_pylist() for column in table.columns))
    return sorted(map(tuple, table), key=lambda row: tuple(map(_nulls_first_key, row)))


def _values_match(a, b, tolerance):
    if isinstance(a, float) and isinstance(b, float):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(
            a, b, rel_tol=tolerance, abs_tol=tolerance / 100
        )
    return a == b


def assert_same_rows(actual, expected, tolerance=1e-10):
    """Assert that rows match in any order, including duplicates, with floats within `tolerance`."""
    actual = rows_of(actual)
    expected = rows_of(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        matches = (
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert all(matches), f"{actual_row} is not {expected_row}"


def assert_matches_sql(df, data_dir, sql):
    """Assert that `df` has the same column names, types and rows as the DuckDB query result."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.schema.names == expected.schema.names
    for actual_type, expected_type in zip(actual.schema.types, expected.schema.types):
        assert (
            actual_type == expected_type
            or actual_type.value_type == expected_type.value_type
        )
    assert_same_rows(actual, expected)


def inject_task_failures(df):
    """Return a DataFrame whose tasks fail halfway once, then emit rows in reverse on retry."""

    def fail_once(batches):
        rows = pa.Table.from_batches(batches)
        if TaskContext.get().attemptNumber() == 0:
            yield from rows.slice(len(rows) // 2).to_batches()
            raise OSError("lost on purpose")
        yield from rows[::-1].to_batches()

    return df.mapInArrow(fail_once, df.schema)


def get_physical_plan(df):
    """Return the formatted physical plan as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def list_parquet_files(directory):
    """Return sorted Parquet part files under `directory`. File names change on every rewrite."""
    return sorted(Path(directory).rglob("part-*.parquet"))
