"""Mitigate data skew by salting hot keys.

A single cloned device, gateway address or large account can make up a third of a table.
Aggregations handle this through partial aggregation before the shuffle. Joins, full rankings and
hash-clustered writes do not, and adaptive query execution does not split a skewed join whose other
side has just been aggregated, which is the usual case here. These operators therefore measure skew
first and salt only the hot keys.
"""

import math
import re
from collections import defaultdict
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from fleetglass.session import (
    HOT_KEY_MIN_ROWS,
    get_setting,
    get_shuffle_partitions,
    will_be_broadcast,
)

SALT_COL = "_piece"
_MIN_SLOTS = 16384
_SLOTS_PER_PARTITION = 16


def row_salt(df: DataFrame) -> Column:
    """Hash each row into a salt, including its partition ID to spread duplicate rows.

    The salt is independent of row order and excludes floating-point values, whose low bits may
    depend on that order, so a retried task sends every row to the same partition.
    """
    stable_cols = [
        name for name, dtype in df.dtypes if not re.search("double|float|map<", dtype)
    ]
    return xxhash64(spark_partition_id(), *stable_cols)


class HotKeys:
    """Detect and salt keys with too many rows for one task. Falsy if there are none.

    Skew is measured lazily in one pass over the key columns, unless ``max_rows`` rules out hot
    keys. Rows are counted in hash slots, many per shuffle partition, so the result stays small at
    any key cardinality and non-skewed keys never make a slot hot. If a slot holds more than half
    the rows of an average partition, all of its keys are salted.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], max_rows: float = math.inf):
        self._df = df
        self._partitions = get_shuffle_partitions(df.sparkSession)
        self._hash = xxhash64(*keys)
        num_slots = max(_MIN_SLOTS, _SLOTS_PER_PARTITION * self._partitions)
        self._slot = pmod(self._hash, lit(num_slots)).cast("int")
        self._floor = get_setting(df.sparkSession, HOT_KEY_MIN_ROWS)
        self._max_rows = max_rows

    @cached_property
    def _slot_sizes(self) -> dict[int, int]:
        if self._max_rows <= self._floor:
            return {}
        return dict(
            zip(*self._df.groupBy(self._slot).count().toArrow().to_pydict().values())
        )

    @cached_property
    def _piece_rows(self) -> float:
        return max(self._floor, sum(self._slot_sizes.values()) / (2 * self._partitions))

    @cached_property
    def pieces(self) -> dict[int, int]:
        """Salt bucket count per hot slot, rounded up to a power of two to limit distinct counts."""
        ratios = (
            (slot, count / self._piece_rows) for slot, count in self._slot_sizes.items()
        )
        return {
            slot: 2 ** math.ceil(math.log2(ratio))
            for slot, ratio in ratios
            if ratio > 1
        }

    def __bool__(self) -> bool:
        return bool(self.pieces)

    def is_hot(self) -> Column:
        """Return a predicate matching rows in hot slots, which are the rows that get salted."""
        return self._slot.isin(list(self.pieces))

    def is_hot_itself(self) -> Column:
        """Like :meth:`is_hot`, but exclude keys that only share a hot slot. Costs an extra pass."""
        if not self:
            return lit(False)
        key_counts = self._df.filter(self.is_hot()).groupBy(self._hash).count()
        hot_key_counts = key_counts.filter(
            col("count") > self._piece_rows / 2
        ).collect()
        return self._hash.isin([key_hash for key_hash, _ in hot_key_counts])

    def split(self, df: DataFrame, salt_col: str = SALT_COL) -> DataFrame:
        """Assign each row to one of its key's salt buckets."""
        if not self:
            return df.withColumn(salt_col, lit(0))
        salt = pmod(row_salt(df), self._piece_count()).cast("int")
        return df.withColumn(salt_col, when(self.is_hot(), salt).otherwise(0))

    def replicate(self, df: DataFrame, salt_col: str = SALT_COL) -> DataFrame:
        """Replicate each row across all of its key's salt buckets."""
        return df.withColumn(
            salt_col, explode(sequence(lit(0), self._piece_count() - 1))
        )

    def _piece_count(self) -> Column:
        slots_by_count = defaultdict(list)
        for slot, count in self.pieces.items():
            slots_by_count[count].append(slot)
        return coalesce(
            *(when(self._slot.isin(slots_by_count[n]), n) for n in slots_by_count),
            lit(1),
        )


def _require_same_key_types(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> None:
    # Equal values of different types hash differently, so their salt buckets would not match.
    for key in keys:
        dtypes = [side.schema[key].dataType.simpleString() for side in (left, right)]
        if dtypes[0] != dtypes[1]:
            raise TypeError(
                f"join key {key!r} is {dtypes[0]} on one side, {dtypes[1]} on the other"
            )


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join a potentially skewed table to a lookup table with few rows per key.

    If ``right`` is small enough for Spark to broadcast, skew is harmless and is not measured.
    Otherwise the hot keys are salted. ``how`` is ``inner``, ``left``, ``left_semi`` or
    ``left_anti``. Pass ``hot`` to reuse skew statistics, or to compute them from a table that is
    cheaper to scan than ``left``; it affects only partitioning, not the result.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"cannot salt a {how!r} join")
    _require_same_key_types(left, right, keys)
    hot = HotKeys(left, keys) if hot is None else hot
    if will_be_broadcast(right) or not hot:
        joined = left.join(right, list(keys), how)
    else:
        joined = (
            hot.split(left)
            .join(hot.replicate(right), [*keys, SALT_COL], how)
            .drop(SALT_COL)
        )
    right_cols = [name for name in joined.columns if name not in left.columns]
    return joined.select(*left.columns, *right_cols)


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: tuple[HotKeys, HotKeys] | None = None,
) -> DataFrame:
    """Perform an ``inner`` or ``left`` join where either side may have hot keys.

    A key that is hot on both sides is salted on both, and each pair of salt buckets is joined
    separately. ``hot`` holds the left and right skew statistics; see :func:`lookup_join`.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"cannot salt both sides of a {how!r} join")
    hot_left, hot_right = hot or (HotKeys(left, keys), HotKeys(right, keys))
    if will_be_broadcast(right) or not hot_right:
        return lookup_join(left, right, keys, how, hot_left)
    right_salt_col = "_right_piece"
    matched = lookup_join(
        hot_right.replicate(left, right_salt_col),
        hot_right.split(right, right_salt_col),
        [*keys, right_salt_col],
        hot=hot_left,
    ).drop(right_salt_col)
    if how == "inner":
        return matched
    unmatched = lookup_join(
        left, right.select(*keys).distinct(), keys, "left_anti", hot_left
    )
    return matched.unionByName(unmatched, allowMissingColumns=True)
