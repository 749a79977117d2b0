"""A file format for token ids, bit-packed to the minimum width the vocabulary needs.

All numbers are little-endian. A file contains these sections, in order:

=================  ====================================================================
header             magic, bits per id, ids per block, document count, leading null count
document ids       int64 each, ascending
document offsets   int64 each, plus an end offset: token offset of each document
block offsets      int64 each, plus an end offset: byte offset of each block in the file
block checksums    CRC-32 each
blocks             fixed-width ids, least significant bit first; blocks are byte-aligned
=================  ====================================================================
"""

import struct
import zlib
from collections.abc import Sequence
from itertools import pairwise
from typing import BinaryIO

import numpy as np

from fleetglass.llm.batches import lengths_to_offsets

_MAGIC = b"FGTOKEN1"
_HEADER_FORMAT = "<8sIIQQ"
# Eight ids of any width fill a whole number of bytes, so every group has the same bit layout.
_GROUP_SIZE = 8


def required_bits(vocabulary_size: int) -> int:
    """Return the minimum bit width that fits every id below ``vocabulary_size``."""
    if not 1 <= vocabulary_size <= 2**32:
        raise ValueError(f"cannot pack a vocabulary of {vocabulary_size} ids")
    return max(1, (vocabulary_size - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Pack ``ids`` into ``bits`` bits each, zero-padding the result to a byte boundary."""
    if len(ids) and not 0 <= ids.min() <= ids.max() < 2**bits:
        raise ValueError(
            f"ids from {ids.min()} to {ids.max()} do not fit in {bits} bits"
        )
    groups = np.pad(ids, (0, -len(ids) % _GROUP_SIZE)).reshape(-1, _GROUP_SIZE)
    packed = np.zeros((len(groups), bits), np.uint8)
    for lane in range(_GROUP_SIZE):
        first_byte, shift = divmod(lane * bits, 8)
        shifted = groups[:, lane].astype(np.uint64) << shift
        for byte in range(-(-(shift + bits) // 8)):
            packed[:, first_byte + byte] |= (shifted >> 8 * byte).astype(np.uint8)
    return packed.tobytes()[: -(-len(ids) * bits // 8)]


def unpack(packed: bytes, bits: int, count: int) -> np.ndarray:
    """Decode the first ``count`` ids from the output of :func:`pack` as unsigned 32-bit integers."""
    n_groups = -(-count // _GROUP_SIZE)
    padded = packed.ljust((n_groups + 1) * bits + 8, b"\0")
    ids = np.empty((n_groups, _GROUP_SIZE), "<u4")
    for lane in range(_GROUP_SIZE):
        first_byte, shift = divmod(lane * bits, 8)
        words = np.ndarray(n_groups, "<u8", padded, offset=first_byte, strides=(bits,))
        ids[:, lane] = (words >> shift) & (2**bits - 1)
    return ids.ravel()[:count]


def write_shard(
    file: BinaryIO,
    doc_ids: Sequence[int | None],
    documents: Sequence[np.ndarray],
    bits: int,
    block_ids: int,
) -> None:
    """Write a shard of token ids. Documents must be sorted by ascending ``doc_ids``, nulls first."""
    if block_ids < 1 or block_ids % _GROUP_SIZE:
        raise ValueError(
            f"a block must hold a multiple of {_GROUP_SIZE} ids, not {block_ids}"
        )
    packed = memoryview(pack(np.concatenate(documents), bits))
    bounds = [*range(0, len(packed), block_ids * bits // 8), len(packed)]
    checksums = np.array([zlib.crc32(packed[a:b]) for a, b in pairwise(bounds)], "<u4")
    index = [
        struct.pack(
            _HEADER_FORMAT, _MAGIC, bits, block_ids, len(doc_ids), doc_ids.count(None)
        ),
        np.array([doc_id or 0 for doc_id in doc_ids], "<i8").tobytes(),
        lengths_to_offsets([len(ids) for ids in documents]).astype("<i8").tobytes(),
    ]
    data_offset = sum(map(len, index)) + 8 * len(bounds) + checksums.nbytes
    block_offsets = np.array(bounds, "<i8") + data_offset
    for section in (*index, block_offsets.tobytes(), checksums.tobytes(), packed):
        file.write(section)


class Shard:
    """Random-access reader for an open shard file. Reads only the index and the requested blocks.

    The token ids of document ``doc_ids[k]`` are at positions ``[offsets[k], offsets[k + 1])``.
    """

    def __init__(self, file: BinaryIO):
        self._file = file
        header = file.read(struct.calcsize(_HEADER_FORMAT))
        magic, self.bits, self._block_ids, n_docs, n_null_ids = struct.unpack(
            _HEADER_FORMAT, header
        )
        if magic != _MAGIC:
            raise ValueError("not a file of packed token ids")
        self.doc_ids = [None] * n_null_ids + self._numbers("<i8", n_docs)[
            n_null_ids:
        ].tolist()
        self.offsets = self._numbers("<i8", n_docs + 1)
        n_blocks = -(-len(self) // self._block_ids)
        self._block_offsets = self._numbers("<i8", n_blocks + 1)
        self._checksums = self._numbers("<u4", n_blocks)

    def _numbers(self, dtype: str, count: int) -> np.ndarray:
        return np.frombuffer(
            self._file.read(np.dtype(dtype).itemsize * count), dtype, count
        )

    def __len__(self) -> int:
        return int(self.offsets[-1])

    def read(self, start: int, stop: int) -> np.ndarray:
        """Read the ids at positions ``[start, stop)``. Raise ``ValueError`` if a block is corrupt."""
        if not 0 <= start <= stop <= len(self):
            raise IndexError(f"places {start} to {stop} of {len(self)}")
        start_block = start // self._block_ids
        stop_block = -(-stop // self._block_ids)
        bounds = self._block_offsets[start_block : stop_block + 1]
        self._file.seek(int(bounds[0]))
        packed = self._file.read(int(bounds[-1] - bounds[0]))
        for block, (a, b) in enumerate(pairwise(bounds - bounds[0]), start_block):
            if zlib.crc32(packed[a:b]) != self._checksums[block]:
                raise ValueError(f"block {block} is damaged")
        base_offset = start_block * self._block_ids
        return unpack(packed, self.bits, stop - base_offset)[start - base_offset :]
