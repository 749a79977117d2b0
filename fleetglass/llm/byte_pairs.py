"""Byte-level BPE encoding and decoding with a given table of merge ranks.

Both operate row by row and need no shuffle. Encoding an n-byte piece takes O(n log n) time, versus
O(n²) for the naive best-pair search, so a single very long "word" cannot stall a task.
"""

import base64
from collections.abc import Callable, Mapping
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from fleetglass.llm.batches import (
    TokenIdCache,
    list_array,
    cache_per_worker,
    use_small_batches,
)
from fleetglass.llm.documents import unique_column_name, text_or_empty, with_column_once

Ranks = Mapping[bytes, int]

# Pre-tokenization pattern used by the public 50k vocabularies: contractions, words, numbers,
# runs of other symbols, and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_NO_RANK = 2**24


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a vocabulary file with one base64-encoded token and its rank per line."""
    lines = filter(None, Path(path).read_bytes().splitlines())
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


def _set_leaf(tree: list[int], node: int, key: int) -> None:
    """Update a leaf of a min segment tree and propagate the change to affected ancestors."""
    while node and tree[node] != key:
        tree[node] = key
        if tree[node ^ 1] < key:
            key = tree[node ^ 1]
        node >>= 1


def merge_piece(piece: bytes, ranks: Ranks) -> list[int]:
    """Encode a piece by merging the leftmost lowest-ranked pair until no ranked pair remains.

    Uses a segment tree with one leaf per byte position. The leaf at each token's start stores
    ``rank * n + position`` for that token paired with the next, so the root identifies the next
    merge. Each merge updates three leaves: those of the two merged tokens and their left neighbour.
    """
    if piece in ranks:
        return [ranks[piece]]
    n, get_rank = len(piece), ranks.get
    sentinel = _NO_RANK * n
    pair_keys = [get_rank(piece[i : i + 2], _NO_RANK) * n + i for i in range(n - 1)]
    tree = [sentinel] * max(n, 1) + pair_keys + [sentinel]
    for node in range(n - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right
    ends = list(range(1, n + 1))
    prev_starts = list(range(-1, n))

    while tree[1] < sentinel:
        start = tree[1] % n
        next_start = ends[start]
        prev_start = prev_starts[start]
        end = ends[start] = ends[next_start]
        prev_starts[end] = start
        _set_leaf(tree, n + next_start, sentinel)
        if prev_start >= 0:
            _set_leaf(
                tree,
                n + prev_start,
                get_rank(piece[prev_start:end], _NO_RANK) * n + prev_start,
            )
        next_rank = (
            get_rank(piece[start : ends[end]], _NO_RANK) if end < n else _NO_RANK
        )
        _set_leaf(tree, n + start, next_rank * n + start)

    ids, start = [], 0
    while start < n:
        ids.append(ranks[piece[start : ends[start]]])
        start = ends[start]
    return ids


class _Codec:
    """BPE encoder and decoder for Arrow batches."""

    def __init__(self, ranks: Ranks, pattern: str):
        tokens = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(map(tokens.get, range(max(tokens) + 1)), pa.binary())
        self._memo = TokenIdCache(lambda piece: merge_piece(piece.encode(), ranks))
        self._pieces = partial(regex.compile(pattern).findall, concurrent=False)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        ids = [self._memo.ids(self._pieces(text)) for text in texts.to_pylist()]
        return list_array(np.concatenate(ids), [len(row) for row in ids])

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        flat_ids = id_lists.flatten()
        lengths = id_lists.value_lengths().fill_null(0).to_numpy()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        tokens = list_array(
            self._tokens.take(pc.if_else(in_range, flat_ids, None)), lengths
        )
        return pc.if_else(id_lists.is_valid(), pc.binary_join(tokens, b""), None)

    def encode_and_decode(self, texts: pa.Array) -> pa.Array:
        """Return a struct of the token ids and their decoded bytes for each text."""
        ids = self.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, self.decode(ids)], ["token_ids", "decoded"]
        )


def _make_codec_udf(
    df: DataFrame,
    method: Callable[..., pa.Array],
    return_type: str,
    ranks: Ranks,
    pattern: str,
) -> Callable[[Column | str], Column]:
    if (
        any(bytes([byte]) not in ranks for byte in range(256))
        or max(ranks.values()) >= _NO_RANK
    ):
        raise ValueError(
            f"a vocabulary needs all 256 bytes, and ranks below {_NO_RANK}"
        )
    if regex.compile(pattern).groups:
        raise ValueError("the split pattern must not have capturing groups")
    use_small_batches(df.sparkSession)
    get_codec = cache_per_worker(df.sparkSession, _Codec, dict(ranks), pattern)

    @arrow_udf(return_type)
    def apply_codec(values: pa.Array) -> pa.Array:
        return method(get_codec(), values)

    return apply_codec


def encode(docs: DataFrame, ranks: Ranks, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add ``token_ids`` for the full text, encoding each match of ``pattern`` separately.

    Null and empty texts yield no tokens. Special tokens are not recognized and are encoded as plain
    text. Rows are encoded independently, so duplicate rows and null ids need no special handling.
    """
    encode_udf = _make_codec_udf(docs, _Codec.encode, "array<int>", ranks, pattern)
    return with_column_once(docs, "token_ids", encode_udf(text_or_empty()))


def decode(encoded_df: DataFrame, ranks: Ranks) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column; partial texts may be invalid UTF-8.

    The result is null if the list is null or contains a null or out-of-vocabulary id.
    """
    decode_udf = _make_codec_udf(
        encoded_df, _Codec.decode, "binary", ranks, SPLIT_PATTERN
    )
    return encoded_df.withColumn("decoded", decode_udf("token_ids"))


def encode_and_decode(
    docs: DataFrame,
    ranks: Ranks,
    pattern: str = SPLIT_PATTERN,
    decoded_col: str = "decoded",
) -> DataFrame:
    """Combine :func:`encode` and :func:`decode`, using a single Python worker per task."""
    schema = "token_ids array<int>, decoded binary"
    temp_col = unique_column_name(docs, "_coded")
    codec_udf = _make_codec_udf(docs, _Codec.encode_and_decode, schema, ranks, pattern)
    new_cols = {
        "token_ids": col(temp_col)["token_ids"],
        decoded_col: col(temp_col)["decoded"],
    }
    return (
        with_column_once(docs, temp_col, codec_udf(text_or_empty()))
        .withColumns(new_cols)
        .drop(temp_col)
    )


def encode_and_check(
    docs: DataFrame, ranks: Ranks, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Add ``token_ids`` as in :func:`encode`, and ``round_trip``, true if they decode to the text."""
    temp_col = unique_column_name(docs, "_decoded")
    encoded_df = encode_and_decode(docs, ranks, pattern, temp_col)
    return encoded_df.withColumn(
        "round_trip", col(temp_col) == text_or_empty().cast("binary")
    ).drop(temp_col)
