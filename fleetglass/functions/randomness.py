"""Deterministic pseudorandom values derived from a secret key and row values.

``rand()`` depends on partitioning and row order, so a task retried after executor loss could
produce different values. Keyed hashes return the same value on every attempt, regardless of
file layout.
"""

import hashlib
import secrets
from collections.abc import Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    log1p,
    sha2,
    signum,
    struct,
    substring,
    to_json,
    xxhash64,
)

from fleetglass.schemas import STRING, columns
from fleetglass.session import create_small_dataframe

_MANTISSA_BITS = 52


def generate_key(purpose: str, seed: int | None) -> str:
    """Generate a random 256-bit key, or a deterministic one per ``purpose`` if ``seed`` is set."""
    if seed is None:
        return secrets.token_hex(32)
    return hashlib.sha256(f"{purpose}:{seed}".encode()).hexdigest()


def conceal_key(spark: SparkSession, key: str) -> Column:
    """Wrap ``key`` in a scalar subquery to keep its value out of query plans and event logs."""
    return create_small_dataframe(spark, [(key,)], columns(key=STRING)).scalar()


def random_sort_key(key: Column, col_names: Sequence[str]) -> Column:
    """Return a keyed 64-bit hash that orders distinct values of the columns pseudorandomly."""
    # xxhash64 skips nulls, so (null, 1) and (1, null) would collide without the markers.
    null_markers = [col(name).isNull() for name in col_names]
    return xxhash64(key, *null_markers, *col_names)


def uniform(key: Column, col_names: Sequence[str]) -> Column:
    """Return a uniform sample from the open interval (0, 1), unpredictable without ``key``."""
    digest = sha2(concat(key, to_json(struct(*col_names))), 256)
    bits = conv(substring(digest, 1, _MANTISSA_BITS // 4), 16, 10).cast("bigint")
    return (bits + 0.5) / float(2**_MANTISSA_BITS)


def laplace_noise(
    key: Column, col_names: Sequence[str], scale: Column | float
) -> Column:
    """Return zero-mean Laplace noise, independent for each distinct value of the columns."""
    centred = uniform(key, col_names) - 0.5
    return -signum(centred) * log1p(-2 * F.abs(centred)) * scale
