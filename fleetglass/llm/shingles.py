"""Convert texts to sets of word shingles, represented as sorted hashes.

Text is split on ASCII whitespace, and only A to Z are lowercased. A text shorter than the shingle
width produces one shingle; a text with no words produces none. Hashes have ``TOKEN_BITS`` bits, so
the probability of any hash collision between two 10,000-word texts is 1e-9.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from fleetglass.llm.batches import lengths_to_offsets

# The higher bits are reserved for the shingle's frequency class, which is used to sort sets.
TOKEN_BITS = 57
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _hash_ngrams(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` word hashes."""
    ngram_hashes = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        ngram_hashes ^= word_hashes[offset : offset + len(ngram_hashes)]
        ngram_hashes *= _ODD_MULTIPLIER
        ngram_hashes ^= ngram_hashes >> 32
    return (ngram_hashes >> (64 - TOKEN_BITS)).view(np.int64)


def _sorted_unique(hashes: np.ndarray) -> np.ndarray:
    sorted_hashes = np.sort(hashes)
    return sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the set of ``width``-word shingle hashes for each text. Texts must not be null."""
    word_lists = pc.ascii_split_whitespace(
        pc.ascii_lower(pc.ascii_trim_whitespace(texts))
    )
    encoded = word_lists.flatten().dictionary_encode()
    vocab = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
    )
    word_hashes = vocab_hashes[encoded.indices.to_numpy()]
    ngram_hashes = _hash_ngrams(word_hashes, width)
    sets = []
    blank_mask = pc.equal(pc.list_element(word_lists, 0), "").to_pylist()
    offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
    for is_blank, (start, end) in zip(blank_mask, pairwise(offsets)):
        if is_blank:
            sets.append(np.empty(0, np.int64))
        elif end - start < width:
            sets.append(_hash_ngrams(word_hashes[start:end], end - start))
        else:
            sets.append(_sorted_unique(ngram_hashes[start : end - width + 1]))
    return sets


def set_digest(tokens: np.ndarray) -> bytes:
    """Return a 16-byte digest of a shingle set. Equal sets have equal digests."""
    return xxhash.xxh3_128_digest(tokens)
