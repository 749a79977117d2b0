"""Random train/test splits of exact size, without a full sort or shuffle."""

import math
from bisect import bisect_right
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, shiftright, struct, when

from fleetglass.functions.randomness import generate_key, random_sort_key

TRAIN = "train"
TEST = "test"

_BITS_PER_PASS = 12
_MAX_SORTED_ROWS = 100_000


def require_fraction(train_fraction: float) -> None:
    """Raise ``ValueError`` unless ``train_fraction`` is strictly between 0 and 1."""
    if not 0 < train_fraction < 1:
        raise ValueError(
            f"the training fraction must lie between 0 and 1, got {train_fraction}"
        )


def _find_split_boundary(
    sort_keys_df: DataFrame, train_fraction: float
) -> Sequence | None:
    """Return the sort key of the first test row, or ``None`` if the input is empty.

    Uses radix selection: each pass buckets rows by the next bits of their random key and keeps the
    bucket containing the target rank. One pass handles 400 million rows, and two 1.6 trillion.
    """
    rank = None
    for shift in range(64 - _BITS_PER_PASS, 0, -_BITS_PER_PASS):
        prefix = shiftright("_draw", shift)
        histogram = sorted(sort_keys_df.groupBy(prefix).count().collect())
        if not histogram:
            return None
        if rank is None:
            # Use the exact decimal value, because 0.29 * 100 is below 29 in floating point.
            rank = math.floor(
                Fraction(str(train_fraction)) * sum(count for _, count in histogram)
            )
        offsets = [0, *accumulate(count for _, count in histogram)]
        bucket_index = bisect_right(offsets, rank) - 1
        (bucket_prefix, count), rank = (
            histogram[bucket_index],
            rank - offsets[bucket_index],
        )
        sort_keys_df = sort_keys_df.filter(prefix == bucket_prefix)
        if count <= _MAX_SORTED_ROWS:
            return sort_keys_df.orderBy(*sort_keys_df.columns).offset(rank).first()
    raise ValueError("the row id is not unique")


def split_train_test(
    df: DataFrame,
    row_id: str | Sequence[str],
    train_fraction: float = 0.8,
    seed: int | None = None,
    exact: bool = True,
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Add a ``split`` column that marks a random ``floor(n * train_fraction)`` rows as ``train``.

    A row's random key depends only on the seed and its ``row_id``, so a seeded split is
    reproducible regardless of row order or file layout. ``row_id`` must be unique, alone or
    combined with ``tiebreak``. With ``exact=False``, sizes are approximate and no extra pass is
    needed.
    """
    require_fraction(train_fraction)
    id_cols = [row_id] if isinstance(row_id, str) else list(row_id)
    random_key = random_sort_key(lit(generate_key("split", seed)), id_cols).alias(
        "_draw"
    )
    is_train = random_key < math.floor((train_fraction - 0.5) * 2**64)
    if exact:
        sort_keys_df = df.select(random_key, *id_cols, *tiebreak)
        if boundary := _find_split_boundary(sort_keys_df, train_fraction):
            boundary_cols = (
                lit(value).cast(field.dataType).alias(field.name)
                for value, field in zip(boundary, sort_keys_df.schema)
            )
            is_train = struct(random_key, *id_cols, *tiebreak) < struct(*boundary_cols)
    return df.withColumn("split", when(is_train, TRAIN).otherwise(TEST))
