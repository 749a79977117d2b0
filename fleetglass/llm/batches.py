"""Utilities for UDFs that process Arrow batches of text on executors."""

from array import array
from collections.abc import Callable, Iterable
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

Built = TypeVar("Built")

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_CACHE_MAX_ENTRIES = 600_000
_CACHE_MAX_KEY_LENGTH = 64


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 2 MB, unless the session already configures a limit.

    Tokens, ids and shingles use many times the memory of the source text, while Spark's default
    assumes rows do not expand. A text larger than the limit is still passed intact.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, str(2 * 2**20))


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *args
) -> Callable[[], Built]:
    """Return a getter that lazily evaluates ``factory(*args)`` once per Python worker.

    The arguments are broadcast, so they must be plain data of a fixed size, such as a vocabulary.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["arguments"])
        return cache["built"]

    return get_or_create


class TokenIdCache(dict):
    """Bounded cache mapping short words to their token ids, packed as bytes.

    When full, it evicts the newest entries, since words seen first tend to be the most frequent.
    """

    def __init__(self, encode: Callable[[str], list[int] | bytes]):
        super().__init__()
        self._encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = array("i", self._encode(word)).tobytes()
        if len(word) <= _CACHE_MAX_KEY_LENGTH:
            if len(self) >= _CACHE_MAX_ENTRIES:
                for _ in range(_CACHE_MAX_ENTRIES // 8):
                    self.popitem()
            self[word] = ids
        return ids

    def ids(self, words: Iterable[str]) -> np.ndarray:
        """Return the concatenated token ids of ``words``."""
        return np.frombuffer(b"".join(map(self.__getitem__, words)), np.int32)


def lengths_to_offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def list_array(
    values: np.ndarray | pa.Array, lengths: Iterable[int] | np.ndarray
) -> pa.ListArray:
    """Build an Arrow list array from flat ``values`` and per-list ``lengths``."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )
