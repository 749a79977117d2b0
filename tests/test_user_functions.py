"""Tests for user-defined scalar and table functions and their schema validation."""

import pytest

from fleetglass.operators.user_functions import apply_scalar_udf, apply_table_function
from fleetglass.plans.scores import attach_scores
from fleetglass.schemas import BIGINT, DOUBLE, columns
from tests.support import rows_of

ID_SCHEMA = columns(id=BIGINT)


def test_scalar_udfs_handle_multiple_columns_and_nulls(spark):
    df = spark.createDataFrame(
        [(1, 2**60 + 1), (None, 3), (2, None)], "a int, b bigint"
    )
    scalar_df = apply_scalar_udf(
        df.coalesce(1), ["a", "b"], lambda a, b: f"{a}/{b}", "string", "c"
    )
    assert rows_of(scalar_df.select("c")) == [
        (f"1/{2**60 + 1}",),
        ("2/None",),
        ("None/3",),
    ]
    vectorized_df = apply_scalar_udf(
        df, ["a"], lambda a: a.fillna(0) * 2, "double", "c", vectorized=True
    )
    assert rows_of(vectorized_df.select("c")) == [(0,), (2,), (4,)]


def test_table_function_input_is_projected_and_upcast(spark):
    def transform(df):
        assert df.dtypes == [("id", "bigint")]
        return df.selectExpr("'extra' AS other", "id")

    input_df = spark.sql("SELECT 'secret' AS hidden, 1 AS id")
    assert rows_of(
        apply_table_function(transform, [input_df], [ID_SCHEMA], ID_SCHEMA)
    ) == [(1,)]


@pytest.mark.parametrize(
    ("row", "error"),
    [
        ("1 AS other", ValueError),
        ("'1' AS id", TypeError),
        ("1D AS id", TypeError),
    ],
)
def test_rejects_input_schema_mismatch_before_calling_function(spark, row, error):
    with pytest.raises(error, match="input 1"):
        apply_table_function(
            pytest.fail, [spark.sql(f"SELECT {row}")], [ID_SCHEMA], ID_SCHEMA
        )


def test_rejects_output_schema_mismatch(spark):
    with pytest.raises(TypeError, match="the result"):
        apply_table_function(
            lambda df: df, [spark.range(1)], [ID_SCHEMA], columns(id=DOUBLE)
        )


def test_attach_scores_validates_both_inputs(spark):
    mapping_df = spark.sql("SELECT 'd' AS device_id, 'i' AS instance_id")
    with pytest.raises(ValueError, match="input 2 lacks"):
        attach_scores(mapping_df, spark.sql("SELECT 'd' AS device_id, 0.5D AS score"))
