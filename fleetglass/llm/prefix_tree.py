"""Per-task logic of the Jaccard join: build a trie from a bounded block of sets and probe it.

Tokens are sorted in one global order, so sets with a common prefix share a path, and a probe's
overlap with that path is counted once for all of them. Non-branching chains are compressed into
single edges. Probes traverse the trie together as bitsets, and each is pruned from a subtree as
soon as it or the subtree has too few tokens left to reach the threshold.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from fractions import Fraction
from itertools import chain, groupby, pairwise
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_MAX_PROBES_PER_BATCH = 512
_MAX_PROBE_TOKENS_PER_BATCH = 2**20


class BlockMember(NamedTuple):
    """A shingle set in a block, shared by ``copies`` documents.

    Tokens exclusive to this set are omitted from ``tokens`` but counted in ``size``.
    """

    block: int
    is_visitor: bool
    node: int
    size: int
    tokens: np.ndarray
    copies: int = 1


class PrefixTree:
    """A compressed trie, stored as sorted sets and their longest common prefix (LCP) array.

    A subtree is a range of sets, which splits into children at the range's minimum LCP values.
    """

    def __init__(self, members: Iterable[BlockMember]):
        self.members = sorted(
            members, key=lambda member: member.tokens.astype(">i8").tobytes()
        )
        self._vocabulary = np.unique(
            np.concatenate([member.tokens for member in self.members])
        )
        self._paths = [
            self._vocabulary.searchsorted(member.tokens) for member in self.members
        ]
        self._lengths = np.array([len(path) for path in self._paths])
        self._sizes = np.array([member.size for member in self.members])
        self._shared = np.array(
            [self._common(a, b) for a, b in pairwise(self._paths)], int
        )

    @staticmethod
    def _common(a: np.ndarray, b: np.ndarray) -> int:
        return np.append(a[: len(b)] != b[: len(a)], True).argmax()

    def _bits(self, tokens: np.ndarray) -> np.ndarray:
        """Encode a set as a bitset over the vocabulary."""
        indices = self._vocabulary.searchsorted(tokens)
        mask = np.zeros(-(-len(self._vocabulary) // 64) * 64, bool)
        mask[indices[self._vocabulary.take(indices, mode="clip") == tokens]] = True
        return np.packbits(mask).view(np.uint64)

    @staticmethod
    def _follow(
        bitsets: np.ndarray, active: np.ndarray, edge: np.ndarray, start: int
    ) -> np.ndarray:
        """Count each active probe's tokens on the edge, and those from ``start`` to the edge's end."""
        first_word = start // 64
        stop_word = edge[-1] // 64 + 1
        masks = np.zeros((2, 1, 64 * (stop_word - first_word)), bool)
        masks[0, 0, edge - 64 * first_word] = True
        masks[1, 0, start - 64 * first_word : edge[-1] - 64 * first_word + 1] = True
        hits = bitsets[active, first_word:stop_word] & np.packbits(masks, axis=2).view(
            np.uint64
        )
        return np.bitwise_count(hits).sum(axis=2, dtype=np.int64)

    def matches(
        self, probes: Sequence[BlockMember], threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the index of each matching member with the indices of the probes it matches."""
        bitsets = np.stack([self._bits(probe.tokens) for probe in probes])
        sizes = np.array([probe.size for probe in probes])
        numerator, denominator = threshold.as_integer_ratio()

        def meets_threshold(
            overlap: np.ndarray, active: np.ndarray, size: int
        ) -> np.ndarray:
            return denominator * overlap >= numerator * (sizes[active] + size - overlap)

        n_in_vocab = np.bitwise_count(bitsets).sum(axis=1, dtype=np.int64)
        stack = [
            (
                0,
                len(self.members),
                0,
                np.arange(len(probes)),
                np.zeros_like(n_in_vocab),
                n_in_vocab,
            )
        ]
        while stack:
            low, high, depth, active, overlap, remaining = stack.pop()
            max_overlap = overlap + np.minimum(
                remaining, self._lengths[low:high].max() - depth
            )
            can_match = meets_threshold(
                max_overlap, active, self._sizes[low:high].min()
            )
            if not can_match.any():
                continue
            active, overlap, remaining = (
                active[can_match],
                overlap[can_match],
                remaining[can_match],
            )
            path = self._paths[low]
            lcp = self._shared[low : high - 1]
            end = lcp.min(initial=len(path))
            if end > depth:
                start = path[depth - 1] + 1 if depth else 0
                matched, consumed = self._follow(
                    bitsets, active, path[depth:end], start
                )
                overlap, remaining = overlap + matched, remaining - consumed
            if high - low > 1:
                bounds = [low, *(low + 1 + np.flatnonzero(lcp == end)), high]
                stack += [
                    (a, b, end, active, overlap, remaining) for a, b in pairwise(bounds)
                ]
            elif len(
                probe_indices := active[
                    meets_threshold(overlap, active, self._sizes[low])
                ]
            ):
                yield low, probe_indices


def _batch_probes(probes: Iterable[BlockMember]) -> Iterator[list[BlockMember]]:
    batch, n_tokens = [], 0
    for probe in probes:
        batch.append(probe)
        n_tokens += len(probe.tokens)
        if (
            len(batch) == _MAX_PROBES_PER_BATCH
            or n_tokens >= _MAX_PROBE_TOKENS_PER_BATCH
        ):
            yield batch
            batch, n_tokens = [], 0
    if batch:
        yield batch


def spanning_links(
    tree: PrefixTree, probes: Sequence[BlockMember], threshold: Fraction
) -> Iterator[tuple[int, int]]:
    """Yield a spanning forest of the similar pairs, skipping pairs that are already connected."""
    nodes, node_indices = np.unique(
        [m.node for m in chain(tree.members, probes)], return_inverse=True
    )
    groups = np.arange(len(nodes))
    for member_index, probe_indices in tree.matches(probes, threshold):
        source = node_indices[member_index]
        targets = node_indices[len(tree.members) + probe_indices]
        for target in targets[groups[targets] != groups[source]]:
            if groups[target] != groups[source]:
                groups[groups == groups[target]] = groups[source]
                yield nodes[source], nodes[target]


def link_counts(
    tree: PrefixTree, probes: Sequence[BlockMember], threshold: Fraction
) -> Iterator[tuple[int, int]]:
    """Yield each node with the document count of the other sets it matches in this probe batch."""
    nodes, copies = np.array([(probe.node, probe.copies) for probe in probes]).T
    probe_link_counts = np.zeros_like(copies)
    for member_index, probe_indices in tree.matches(probes, threshold):
        member = tree.members[member_index]
        yield member.node, copies[probe_indices][
            nodes[probe_indices] != member.node
        ].sum()
        probe_link_counts[probe_indices] += member.copies
    if probes[0].is_visitor:
        yield from zip(nodes, probe_link_counts)


def _iter_members(batches: Iterator[pa.RecordBatch]) -> Iterator[BlockMember]:
    for batch in batches:
        for fields, tokens in zip(
            batch.drop_columns("tokens").to_pylist(), batch["tokens"]
        ):
            yield BlockMember(**fields, tokens=tokens.values.to_numpy())


def probe_blocks(
    batches: Iterator[pa.RecordBatch],
    report: Callable,
    threshold: Fraction,
    among_residents: bool,
) -> Iterator[pa.RecordBatch]:
    """Run :func:`spanning_links` or :func:`link_counts` per block, yielding columns ``a``, ``b``.

    Rows must be sorted by block, with the build side (residents) before the probe side (visitors).
    Probe rows are compared only with the build side and are streamed in batches, so their number
    is unbounded.
    """
    for _, block in groupby(_iter_members(batches), attrgetter("block")):
        for is_probe_side, members in groupby(block, attrgetter("is_visitor")):
            if not is_probe_side:
                tree = PrefixTree(members)
                members = (
                    tree.members if among_residents and len(tree.members) > 1 else []
                )
            for probes in _batch_probes(members):
                if rows := list(report(tree, probes, threshold)):
                    yield pa.record_batch(list(np.array(rows).T), ["a", "b"])
