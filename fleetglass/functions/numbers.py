"""Column expressions for parsing numeric strings and handling NaN and infinity."""

import math
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, replace, when

DECIMAL = r"[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?"
_LENIENT_NUMBER_PATTERN = (
    r"\A\s*+[+-]?(?:[0-9][0-9,]*+(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*+\z"
)


def is_finite(number: Column) -> Column:
    """Return true for finite values, false for NaN and infinity, and null for null."""
    return F.abs(number.cast("double")) < math.inf


def all_finite(col_names: Iterable[str]) -> Column:
    """Check whether all the given columns are finite."""
    return reduce(
        lambda a, b: a & b, (is_finite(col(name)) for name in col_names), lit(True)
    )


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinity with null so that aggregates skip them."""
    return when(is_finite(number), number)


def decimal_or_null(text: Column) -> Column:
    """Parse a decimal string as a finite double, or return null. Allows surrounding whitespace."""
    return when(
        text.rlike(rf"\A\s*+{DECIMAL}\s*+\z"), finite_or_null(text.try_cast("double"))
    )


def to_double(text: Column) -> Column:
    """Parse a string as a double, returning 0.0 for null, malformed input or overflow.

    Accepts surrounding whitespace, a sign, an exponent and commas in the integer part.
    """
    number = replace(text, lit(","), lit("")).try_cast("double")
    return coalesce(
        when(text.rlike(_LENIENT_NUMBER_PATTERN), finite_or_null(number)), lit(0.0)
    )
