"""Fuzzy matching of text against a lexicon of abusive terms, with context-based weighting."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import array_distinct, array_remove, arrow_udf

from fleetglass.llm.batches import (
    list_array,
    lengths_to_offsets,
    cache_per_worker,
    use_small_batches,
)
from fleetglass.llm.fuzzy_terms import TermTrie

# Cues that a remark addresses the reader, in English, German, French and Spanish.
SECOND_PERSON_WORDS = (
    "you your yours yourself du dich dir dein deine tu toi vous tú eres usted".split()
)
# Cues for reported speech or for mentioning a word rather than using it, in the same languages.
REPORTING_WORDS = (
    "said says wrote writes called quoted word words term insult "
    "sagte schrieb nannte wort dit écrit mot dijo escribió llamó palabra"
).split()

# Weight multipliers for terms that are quoted, follow a reporting word, or address the reader.
QUOTED, REPORTED, AIMED = 0.05, 0.25, 1.5
_CUE_WINDOW = 4
_QUOTE_WINDOW = 20

_MATCHES_SCHEMA = (
    "n_words long, "
    "matches array<struct<position: long, word: string, term: string, edits: long, "
    "weight: double, context: double>>"
)


class Term(NamedTuple):
    """A term's exact-match weight, maximum edit distance and fuzzy-match weight."""

    weight: float
    edits: int
    misspelled_weight: float


@dataclass(frozen=True)
class Lexicon:
    """Abusive terms, plus an allowlist of similarly spelled harmless words."""

    terms: Mapping[str, Term]
    harmless: frozenset[str] = frozenset()


class _TokenizedBatch:
    """Tokenized texts, dictionary-encoded so string functions run once per distinct token.

    Text is split on whitespace and after punctuation. Tokens are lowercased and stripped of
    leading and trailing symbols. Inner symbols are kept, so ``id!ot`` is a single token.
    """

    def __init__(self, texts: pa.Array):
        spaced = pc.replace_substring_regex(texts, r"([,.;:/?'’—–-])(\pL)", r"\1 \2")
        tokens = pc.utf8_split_whitespace(spaced)
        encoded = tokens.flatten().dictionary_encode()
        self.offsets = lengths_to_offsets(tokens.value_lengths().to_numpy())
        self.spelling_at = encoded.indices.to_numpy()
        self.spellings = encoded.dictionary
        trimmed = pc.utf8_trim(self.spellings, ".,")
        non_alnum = pc.invert(pc.utf8_is_alnum(trimmed))
        cleaned = pc.replace_substring_regex(
            trimmed.filter(non_alnum), r"^[^\pL\pN]+|[^\pL\pM\pN]+$", ""
        )
        self.plain = pc.utf8_lower(pc.replace_with_mask(trimmed, non_alnum, cleaned))

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each token position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def context(self, positions: np.ndarray) -> np.ndarray:
        """Return the weight multiplier for each position, from nearby tokens in the same text."""
        shifts = np.arange(-_QUOTE_WINDOW, _QUOTE_WINDOW + 1)
        text_idx = self.text_of(positions)[:, None]
        window = positions[:, None] + shifts
        in_bounds = (window >= self.offsets[text_idx]) & (
            window < self.offsets[text_idx + 1]
        )
        unique_ids, inverse = np.unique(
            self.spelling_at.take(window, mode="clip"), return_inverse=True
        )
        spellings = self.spellings.take(unique_ids)
        normalized = self.plain.take(unique_ids)

        def to_mask(flags: pa.Array) -> np.ndarray:
            return in_bounds & flags.to_numpy(zero_copy_only=False)[inverse]

        def find_last(mask: np.ndarray) -> np.ndarray:
            return np.where(mask, shifts, -np.inf).max(axis=1)

        opens_quote = to_mask(
            pc.match_substring_regex(spellings, """^[(\\[]*["'“‘„«]""")
        )
        closes_quote = to_mask(
            pc.match_substring_regex(spellings, """["'”’“»][.,;:!?)\\]]*$""")
        )
        word_closes_quote = closes_quote & to_mask(pc.not_equal(normalized, ""))
        is_open = find_last(opens_quote & (shifts <= 0)) > find_last(
            word_closes_quote & (shifts < 0)
        )
        quoted = is_open & (closes_quote & (shifts >= 0)).any(axis=1)
        in_cue_window = np.abs(shifts) <= _CUE_WINDOW
        reported = (
            to_mask(pc.is_in(normalized, pa.array(REPORTING_WORDS)))
            & in_cue_window
            & (shifts < 0)
        ).any(axis=1)
        targeted = (
            to_mask(pc.is_in(normalized, pa.array(SECOND_PERSON_WORDS))) & in_cue_window
        ).any(axis=1)
        return np.select([quoted, reported, targeted], [QUOTED, REPORTED, AIMED], 1.0)


def distinct_words(spark: SparkSession, text: Column) -> Column:
    """Return the distinct words of a non-null text, normalized for lexicon lookup."""
    use_small_batches(spark)

    @arrow_udf("array<string>")
    def tokenize(texts: pa.Array) -> pa.Array:
        batch = _TokenizedBatch(texts)
        return list_array(batch.plain.take(batch.spelling_at), np.diff(batch.offsets))

    return array_remove(array_distinct(tokenize(text)), "")


class _LexiconMatcher:
    """Trie-based matcher that finds lexicon terms in batches of texts."""

    def __init__(
        self, terms: Mapping[str, tuple[float, int, float]], allowlist: frozenset[str]
    ):
        self._trie = TermTrie(
            {term: max_edits for term, (_, max_edits, _) in terms.items()}
        )
        weights = [(exact, misspelled) for exact, _, misspelled in terms.values()]
        self._weights = np.array(weights).reshape(-1, 2)
        self._terms, self._harmless = (
            pa.array(list(words), pa.string()) for words in (terms, allowlist)
        )

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        batch = _TokenizedBatch(texts)
        term_ids, edits = self._trie.nearest(batch.plain)
        allowlisted = pc.is_in(batch.plain, self._harmless).to_numpy(
            zero_copy_only=False
        )
        positions = np.flatnonzero(((term_ids >= 0) & ~allowlisted)[batch.spelling_at])
        word_ids = batch.spelling_at[positions]
        text_idx = batch.text_of(positions)
        matches = {
            "position": positions - batch.offsets[text_idx],
            "word": batch.plain.take(word_ids),
            "term": self._terms.take(term_ids[word_ids]),
            "edits": edits[word_ids],
            "weight": self._weights[term_ids[word_ids], np.sign(edits[word_ids])],
            "context": batch.context(positions),
        }
        match_counts = np.bincount(text_idx, minlength=len(texts))
        match_lists = list_array(
            pa.record_batch(matches).to_struct_array(), match_counts
        )
        return pa.StructArray.from_arrays(
            [np.diff(batch.offsets), match_lists], ["n_words", "matches"]
        )


def find_terms(spark: SparkSession, text: Column, lexicon: Lexicon) -> Column:
    """Return a struct of ``n_words`` and the ordered lexicon ``matches`` for a non-null text.

    Each match holds the ``word``, its token ``position``, the matched ``term``, the edit distance
    (``edits``), the term's ``weight``, and a ``context`` multiplier that downweights quotations.
    """
    use_small_batches(spark)
    terms = {term: tuple(entry) for term, entry in lexicon.terms.items()}
    get_matcher = cache_per_worker(spark, _LexiconMatcher, terms, lexicon.harmless)

    @arrow_udf(_MATCHES_SCHEMA)
    def match_abusive_terms(texts: pa.Array) -> pa.Array:
        return get_matcher()(texts)

    return match_abusive_terms(text)
