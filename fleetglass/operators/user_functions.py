"""Apply user-defined scalar and table functions with declared types and schemas."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DataType, StructType

from fleetglass.operators.columns import require_columns

# Lossless widening conversions for each type.
_WIDER_TYPES = {
    "tinyint": ("smallint", "int", "bigint", "float", "double"),
    "smallint": ("int", "bigint", "float", "double"),
    "int": ("bigint", "double"),
    "float": ("double",),
}


def apply_scalar_udf(
    df: DataFrame,
    input_cols: Sequence[str],
    fn: Callable,
    return_type: DataType | str,
    output_col: str,
    vectorized: bool = False,
) -> DataFrame:
    """Add ``output_col`` by applying ``fn`` to ``input_cols`` as a UDF with Arrow serialization.

    ``fn`` receives one value per column, with ``None`` for null. If ``vectorized``, it receives and
    returns pandas Series instead.
    """
    require_columns(df, input_cols)
    udf = (
        pandas_udf(fn, return_type)
        if vectorized
        else F.udf(fn, return_type, useArrow=True)
    )
    return df.withColumn(output_col, udf(*input_cols))


def conform_to_schema(
    df: DataFrame, schema: StructType, table_name: str = "the table"
) -> DataFrame:
    """Select exactly the columns in ``schema``, allowing only lossless type widening."""
    require_columns(df, schema.names, table_name)
    dtypes = dict(df.dtypes)
    for field in schema:
        actual = dtypes[field.name]
        expected = field.dataType.simpleString()
        if actual not in (expected, "void") and expected not in _WIDER_TYPES.get(
            actual, ()
        ):
            raise TypeError(
                f"column {field.name!r} of {table_name} is {actual}, not {expected}"
            )
    return df.to(schema)


def apply_table_function(
    fn: Callable[..., DataFrame],
    inputs: Sequence[DataFrame],
    input_schemas: Sequence[StructType],
    output_schema: StructType,
) -> DataFrame:
    """Apply a DataFrame function, conforming its inputs and output to the declared schemas.

    All inputs are validated before ``fn`` is called, and the output before any rows are computed.
    """
    if len(inputs) != len(input_schemas):
        raise ValueError(
            f"the function declares {len(input_schemas)} inputs, got {len(inputs)}"
        )
    validated_inputs = [
        conform_to_schema(df, schema, f"input {position}")
        for position, (df, schema) in enumerate(zip(inputs, input_schemas), start=1)
    ]
    return conform_to_schema(fn(*validated_inputs), output_schema, "the result")
