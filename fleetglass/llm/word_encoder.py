"""Word-level cached text encoding using a tokenizer from the ``tokenizers`` library."""

import re
import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from fleetglass.llm.batches import TokenIdCache, list_array

# No Unicode normal form composes two of these letters, so each normalizes independently of context.
_LATIN_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0x41, 0x7B), *range(0xC0, 0x100)]))
)
_PUNCTUATION = string.punctuation.replace("'", "")


def _pieces(tokenizer: Tokenizer, text: str) -> list[str]:
    """Normalize and pre-tokenize ``text`` into the pieces passed to the tokenizer's model."""
    if tokenizer.normalizer is not None:
        text = tokenizer.normalizer.normalize_str(text)
    if tokenizer.pre_tokenizer is None:
        return [text]
    return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]


def _letter_table(tokenizer: Tokenizer) -> dict[int, str] | None:
    """Build a translation table from Latin letters to their normalized forms.

    Return None if the fast path is unsafe: a run of letters is not pre-tokenized as a single piece
    delimited by punctuation, or the tokenizer has non-special added tokens.
    """
    table = {
        ord(letter): "".join(_pieces(tokenizer, letter)) for letter in _LATIN_LETTERS
    }
    normalized = _LATIN_LETTERS.translate(table)
    splits_on_punctuation = all(
        _pieces(tokenizer, _LATIN_LETTERS + suffix)
        == [normalized, *_pieces(tokenizer, suffix)]
        for suffix in (*_PUNCTUATION, _PUNCTUATION)
    )
    has_added_tokens = any(
        not tok.special for tok in tokenizer.get_added_tokens_decoder().values()
    )
    return table if splits_on_punctuation and not has_added_tokens else None


def text_encoder(
    tokenizer_json: str, by_word: bool
) -> Callable[[pa.Array], list[np.ndarray]]:
    """Build a function that encodes a batch of texts as token IDs, from a serialized tokenizer.

    If ``by_word`` is set, token IDs are cached per word. Normalization and pre-tokenization
    dominate the cost of a cache miss, so words made of Latin letters take a fast path that calls
    the tokenizer's model directly.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True

    def encode_text(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    if not by_word:
        return lambda texts: [
            np.array(encode_text(text), np.int32) for text in texts.to_pylist()
        ]
    table = _letter_table(tokenizer)
    tokenize = tokenizer.model.tokenize
    match_latin_word = re.compile(
        f"([{_LATIN_LETTERS}]+)([{re.escape(_PUNCTUATION)}]*)"
    ).fullmatch

    def encode_word(word: str) -> list[int] | bytes:
        if not (table and (word_match := match_latin_word(word))):
            return encode_text(word)
        if word_match[2]:
            return cache[word_match[1]] + cache[word_match[2]]
        return [token.id for token in tokenize(word.translate(table))]

    def encode_batch_by_word(texts: pa.Array) -> list[np.ndarray]:
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        word_ids = list(
            map(cache.__getitem__, words.dictionary.to_numpy(zero_copy_only=False))
        )
        ids = list_array(
            pa.array(word_ids, pa.binary()).take(words.indices), split.value_lengths()
        )
        return [
            np.frombuffer(row, np.int32) for row in pc.binary_join(ids, b"").to_pylist()
        ]

    cache = TokenIdCache(encode_word)
    return encode_batch_by_word
