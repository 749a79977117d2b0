"""Vectorized fuzzy matching of words against a lexicon, within a small edit distance.

Each word has a bit-parallel Levenshtein automaton (Wu and Manber, "Fast text searching allowing
errors", 1992). All automata traverse the lexicon's trie together, so common term prefixes are
processed once, and a branch is pruned when no automaton remains active.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_EDITS = 2
# A state needs one start bit, one bit per term character, and one per possible insertion.
MAX_TERM_LENGTH = 32 - 1 - MAX_EDITS


@dataclass
class _Node:
    children: dict[str, "_Node"] = field(default_factory=dict)
    edits_below: int = 0
    term: int | None = None


def _advance_states(
    states: Sequence[np.ndarray], char_masks: np.ndarray
) -> list[np.ndarray]:
    """Consume one character, given a bitmask of its positions in each word (``char_masks``).

    Bit i of state e is set if the word's first i characters are within e edits of the input
    consumed so far.
    """
    next_states = [(states[0] << 1) & char_masks]
    for lower_state, state in pairwise(states):
        next_states.append(
            (state << 1) & char_masks
            | lower_state
            | (lower_state | next_states[-1]) << 1
        )
    return next_states


class TermTrie:
    """A trie of terms, each with its own maximum Levenshtein distance."""

    def __init__(self, edits: Mapping[str, int]):
        self._edits = list(edits.values())
        self._root = _Node()
        for term_idx, (term, max_edits) in enumerate(edits.items()):
            if not (0 < len(term) <= MAX_TERM_LENGTH and 0 <= max_edits <= MAX_EDITS):
                raise ValueError(f"cannot search for {term!r} with {max_edits} edits")
            node = self._root
            for char in term:
                node = node.children.setdefault(char, _Node())
                node.edits_below = max(node.edits_below, max_edits)
            node.term = term_idx
        self._rows = {char: k for k, char in enumerate(sorted(set("".join(edits))), 1)}
        self._longest = max(
            (len(term) + max_edits for term, max_edits in edits.items()), default=1
        )

    def _letter_places(self, words: pa.Array) -> np.ndarray:
        """Return a bitmask of the positions of each lexicon character in each word."""
        padded = words.to_numpy(zero_copy_only=False).astype(f"U{self._longest}")
        code_points = padded.view(np.uint32).reshape(-1, self._longest)
        row_by_code_point = np.zeros(0x110000, np.uint16)
        row_by_code_point[list(map(ord, self._rows))] = list(self._rows.values())
        char_masks = np.zeros((len(self._rows) + 1, len(words)), np.uint32)
        word_indices = np.arange(len(words))
        for pos, chars in enumerate(code_points.T, 1):
            char_masks[row_by_code_point[chars], word_indices] |= 1 << pos
        return char_masks

    def matches(self, words: pa.Array) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield (term index, allowed edit distance, indices of the words within that distance)."""
        lengths = pc.utf8_length(words).to_numpy()
        char_masks = self._letter_places(words)
        active = np.flatnonzero(lengths <= self._longest)
        initial = [
            np.full(len(active), 2 ** (e + 1) - 1, np.uint32)
            for e in range(MAX_EDITS + 1)
        ]
        stack = [(self._root, active, initial)]
        while stack:
            node, active, states = stack.pop()
            if node.term is not None:
                for distance, state in enumerate(states[: self._edits[node.term] + 1]):
                    yield node.term, distance, active[
                        (state >> lengths[active]) & 1 == 1
                    ]
            for char, child in node.children.items():
                next_states = _advance_states(
                    states[: child.edits_below + 1],
                    char_masks[self._rows[char]][active],
                )
                (still_active,) = (next_states[-1] != 0).nonzero()
                if len(still_active):
                    stack.append(
                        (
                            child,
                            active[still_active],
                            [state[still_active] for state in next_states],
                        )
                    )

    def nearest(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's nearest term index (-1 if none matches) and its edit distance.

        Ties go to the term listed first.
        """
        term_indices = np.full(len(words), -1)
        distances = np.full(len(words), MAX_EDITS + 1)
        worst_first = sorted(
            self.matches(words), key=lambda match: (-match[1], -match[0])
        )
        for term_idx, distance, word_indices in worst_first:
            term_indices[word_indices], distances[word_indices] = term_idx, distance
        return term_indices, distances
