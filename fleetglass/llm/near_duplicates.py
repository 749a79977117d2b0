"""Near-duplicate clustering with an exact Jaccard self-join on word shingles, using prefix trees.

1. Documents with identical shingle sets are collapsed into one node.
2. A set with too many exclusive shingles cannot match any other. This is checked on a fixed
   fraction of the hash space, which prunes most of a corpus before any full set is shuffled.
3. The remaining sets are sorted rarest shingle first. Two similar sets then share a shingle in
   their short prefixes (Xiao et al., "Efficient similarity joins for near duplicate detection").
4. Each set's leader is the most typical set that shares a prefix token with it. Sets with the same
   leader are split into bounded blocks. Each block is self-joined in a trie and probed by the leader.
5. If sets in different groups and blocks still share a prefix token, the set from the smaller group
   probes the other block's trie.

No step drops a pair that could connect two groups. Pairs within an already connected group are
never enumerated, so the row count grows linearly, not quadratically, with the near duplicates.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    isnull,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    posexplode,
    shiftleft,
    sort_array,
    struct,
    xxhash64,
)

from fleetglass.llm.batches import list_array, use_small_batches
from fleetglass.llm.documents import (
    broadcast_if_small,
    document_key,
    unique_column_name,
    text_or_empty,
    with_column_once,
    exclude_by_key,
)
from fleetglass.llm.prefix_tree import link_counts, probe_blocks, spanning_links
from fleetglass.llm.shingles import TOKEN_BITS, set_digest, shingle_sets
from fleetglass.operators.graph import connected_components
from fleetglass.operators.ranking import top_n_per_key
from fleetglass.operators.skew import HotKeys, lookup_join
from fleetglass.session import get_shuffle_partitions
from fleetglass.sources.scratch import materialize, materialize_and_count

Batches = Iterator[pa.RecordBatch]

_POSTINGS_PER_SLICE = 2**18


@dataclass(frozen=True)
class SimilarityConfig:
    """Two documents are linked if their shingle sets have a Jaccard index of at least ``threshold``.

    ``block_tokens`` and ``block_sets`` control trie size. They affect performance, not the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    block_tokens: int = 2**18
    block_sets: int = 256

    def __post_init__(self):
        if min(self.shingle_words, self.block_tokens, self.block_sets) < 1:
            raise ValueError("shingles and blocks need a size of at least 1")
        if not 0 < self.ratio <= 1:
            raise ValueError(
                f"the threshold must be above 0 and at most 1, got {self.threshold}"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, to avoid rounding errors for pairs exactly at the boundary."""
        return Fraction(self.threshold).limit_denominator(10**6)

    def spare(self, size: Column) -> Column:
        """Return the maximum number of a set's shingles that can be missing from a similar set."""
        numerator, denominator = self.ratio.as_integer_ratio()
        return floor(size * (denominator - numerator) / denominator)


def _owner_id(digest: bytes) -> int:
    return int.from_bytes(digest[:8], signed=True)


def _fingerprint_documents(docs: DataFrame, width: int) -> DataFrame:
    """Return each row's ``key`` and its set's ``size``, ``digest`` and ``owner`` (half the digest)."""

    @arrow_udf("size long, digest binary, owner long")
    def fingerprint_sets(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, width)
        digests = [set_digest(tokens) for tokens in sets]
        fields = [list(map(len, sets)), digests, list(map(_owner_id, digests))]
        return pa.StructArray.from_arrays(fields, ["size", "digest", "owner"])

    fingerprints = docs.select(
        document_key().alias("key"), fingerprint_sets(text_or_empty()).alias("set")
    )
    return fingerprints.select("key", "set.*")


def _merge_owners(
    tokens: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct tokens and the owner of each, or 0 if it has multiple owners."""
    order = np.argsort(tokens)
    tokens, owners = tokens[order], owners[order]
    starts = np.flatnonzero(np.diff(tokens, prepend=-1))
    low = np.minimum.reduceat(owners, starts)
    high = np.maximum.reduceat(owners, starts)
    return tokens[starts], np.where(low == high, low, 0)


def _count_exclusive_shingles(
    docs: DataFrame, similarity: SimilarityConfig, n_shingles: int
) -> DataFrame:
    """Return ``own``, a lower bound on the number of shingles exclusive to each ``owner``.

    Only the lowest hashes are sampled, at twice the fraction that a similar set may be missing. They
    are shuffled as one array per batch and slice of that range, so a shingle common to all documents
    costs one entry per batch. Within a slice, 31 hash bits suffice: collisions only lower the bound.
    """
    width = similarity.shingle_words
    sample_fraction = min(1.0, max(2 * (1 - similarity.threshold), 0.05))
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    n_slices = max(
        8 * n_partitions, int(sample_fraction * n_shingles) // _POSTINGS_PER_SLICE
    )
    slice_width = int(sample_fraction * 2**TOKEN_BITS) // n_slices

    def emit_postings(batches: Batches) -> Batches:
        for batch in batches:
            sets = shingle_sets(batch["text"], width)
            sampled = [
                tokens[: tokens.searchsorted(n_slices * slice_width)] for tokens in sets
            ]
            owners = np.repeat(
                [_owner_id(set_digest(s)) for s in sets], list(map(len, sampled))
            )
            tokens, owners = _merge_owners(np.concatenate(sampled), owners)
            slice_ids, lengths = np.unique(tokens // slice_width, return_counts=True)
            truncated = (tokens & (2**31 - 1)).astype(np.int32)
            lists = {
                "tokens": list_array(truncated, lengths),
                "owners": list_array(owners, lengths),
            }
            yield pa.record_batch({"slice": slice_ids, **lists})

    def count_exclusive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = np.empty(0, np.int32)
        owners = np.empty(0, np.int64)
        for batch in batches:
            tokens = np.append(tokens, batch["tokens"].flatten())
            tokens, owners = _merge_owners(
                tokens, np.append(owners, batch["owners"].flatten())
            )
        counts = np.unique(owners[owners != 0], return_counts=True)
        yield pa.record_batch(list(counts), ["owner", "own"])

    texts = docs.select(text_or_empty().alias("text"))
    postings = texts.mapInArrow(
        emit_postings, "slice long, tokens array<int>, owners array<long>"
    )
    counts = postings.groupBy("slice").applyInArrow(
        count_exclusive, "owner long, own long"
    )
    return counts.groupBy("owner").agg(F.sum("own").alias("own"))


def _select_candidates(
    fingerprints: DataFrame, exclusive_counts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return one document ``key`` for each distinct set that may be similar to another."""
    sets = (
        fingerprints.filter("size > 0")
        .groupBy("owner", "digest", "size")
        .agg(F.min("key").alias("key"))
    )
    owners = sets.groupBy("owner").agg(
        F.max("size").alias("size"), collect_list("key").alias("keys")
    )
    # If two sets collide on the owner id, their combined count cannot be used to prune either.
    is_isolated = (F.size("keys") == 1) & (col("own") > similarity.spare(col("size")))
    candidates = owners.join(exclusive_counts, "owner", "left").filter(
        ~is_isolated.eqNullSafe(True)
    )
    return candidates.select(explode("keys").alias("key"))


def _build_candidate_sets(
    docs: DataFrame, candidates: DataFrame, width: int
) -> DataFrame:
    """Return each candidate's ``node`` with its full shingle set as ``tokens``."""

    @arrow_udf("array<long>")
    def shingle_hashes(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, width)
        return list_array(np.concatenate(sets), list(map(len, sets)))

    texts = docs.select(document_key().alias("key"), "text").join(candidates, "key")
    deduplicated = top_n_per_key(
        texts.select("node", "text"), ["node"], ["node"], 1
    ).drop("rn")
    return with_column_once(deduplicated, "tokens", shingle_hashes("text")).drop("text")


def _sort_tokens_by_frequency(
    sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the sets that can still link, with their ``size`` and shared ``tokens``, rarest first.

    Each token's top bits hold its frequency tier, the logarithm of the number of sets containing it.
    ``typicality`` is the mean tier of a set.
    """
    size = F.size("tokens").cast("long").alias("size")
    postings = sets.select("node", explode("tokens").alias("token"))
    tier = floor(log2(count("*"))).alias("tier")
    tiers = materialize(
        postings.groupBy("token").agg(tier).filter("tier > 0"), "shared-shingles"
    )
    ranked_token = shiftleft("tier", TOKEN_BITS) + col("token")
    sorted_sets = (
        lookup_join(postings, tiers, ["token"])
        .groupBy("node")
        .agg(
            sort_array(collect_list(ranked_token)).alias("tokens"),
            F.sum("tier").alias("tiers"),
        )
        .join(sets.select("node", size), "node")
    )
    can_link = col("size") - F.size("tokens") <= similarity.spare(col("size"))
    typicality = (col("tiers") / col("size")).alias("typicality")
    return sorted_sets.filter(can_link).select("node", "size", "tokens", typicality)


def _prefixes(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each prefix ``token`` with ``reach``, the max size of a match sharing no earlier one."""
    size, n_shared = col("size"), F.size("tokens")
    prefix = F.slice(
        "tokens", 1, (similarity.spare(size) - (size - n_shared) + 1).cast("int")
    )
    postings = sets.withColumn("shared", n_shared)
    postings = postings.select("*", posexplode(prefix).alias("at", "token"))
    numerator, denominator = similarity.ratio.as_integer_ratio()
    remaining = (col("shared") - col("at")).cast("long")
    max_match_size = floor(remaining * (denominator + numerator) / numerator) - size
    return postings.select(
        "token", "node", "size", "typicality", max_match_size.alias("reach")
    )


def _homes(
    prefixes: DataFrame, hot: HotKeys, n_sets: int, similarity: SimilarityConfig
) -> DataFrame:
    """Assign each ``node`` a ``leader`` and a ``block``."""
    leader_rank = struct("typicality", "node")
    leaders = prefixes.groupBy("token").agg(F.max(leader_rank).alias("best"))
    with_leaders = lookup_join(
        prefixes, materialize(leaders, "leaders"), ["token"], hot=hot
    )
    assignments = with_leaders.groupBy("node", "size").agg(
        F.max("best")["node"].alias("leader")
    )
    assignments = materialize(assignments, "families")
    n_blocks = greatest(
        F.sum("size") / similarity.block_tokens, count("*") / similarity.block_sets
    )
    oversized = (
        assignments.groupBy("leader")
        .agg(ceil(n_blocks).alias("blocks"))
        .filter("blocks > 1")
    )
    hot_leaders = HotKeys(assignments, ["leader"], n_sets)
    with_block_counts = lookup_join(
        assignments, oversized, ["leader"], "left", hot_leaders
    )
    salt = pmod(xxhash64("node"), coalesce("blocks", lit(1)))
    return with_block_counts.select(
        "node", "leader", xxhash64("leader", salt).alias("block")
    )


def _probe(
    sets: DataFrame,
    homes: DataFrame,
    visits: DataFrame,
    report: Callable,
    ratio: Fraction,
    among_residents: bool = True,
) -> DataFrame:
    """Partition sets by block, build each trie from ``homes`` and probe it with ``visits``."""
    build_side = homes.select("node", "block", lit(False).alias("is_visitor"))
    assignments = build_side.union(visits.select("node", "block", lit(True)))
    members = assignments.join(sets.drop("typicality"), "node")
    blocks = members.repartition(get_shuffle_partitions(sets.sparkSession), "block")
    task = partial(
        probe_blocks, report=report, threshold=ratio, among_residents=among_residents
    )
    return blocks.sortWithinPartitions("block", "is_visitor").mapInArrow(
        task, "a long, b long"
    )


def _find_blocks_to_probe(
    prefixes: DataFrame, hot: HotKeys, assignments: DataFrame, n_sets: int
) -> DataFrame:
    """Find the other blocks in which each ``node`` may match a set from a larger group."""
    ranks = assignments.groupBy("group").agg(
        struct(count("*").alias("sets"), "group").alias("rank")
    )
    ranked = lookup_join(
        assignments, ranks, ["group"], hot=HotKeys(assignments, ["group"], n_sets)
    )
    postings = prefixes.drop("typicality").join(
        ranked.select("node", "block", "rank"), "node"
    )
    postings = materialize(postings, "postings")

    def aggregate_bounds(*keys: Column | str) -> DataFrame:
        return postings.groupBy(*keys).agg(
            F.min("rank").alias("lowest"),
            F.max("rank").alias("highest"),
            F.min("size").alias("smallest"),
            F.max("reach").alias("farthest"),
        )

    may_link = "rank < highest AND reach >= smallest AND size <= farthest"
    cross_group_tokens = materialize(
        aggregate_bounds("token").filter("lowest < highest"), "contested"
    )
    probe_postings = lookup_join(
        postings, cross_group_tokens, ["token"], hot=hot
    ).filter(may_link)
    block_bounds = aggregate_bounds("token", col("block").alias("host")).join(
        cross_group_tokens, "token", "semi"
    )
    candidates = lookup_join(
        probe_postings.select(*postings.columns), block_bounds, ["token"], hot=hot
    )
    probes = candidates.filter(may_link).filter("host != block")
    return probes.select("node", col("host").alias("block")).distinct()


def _merge_linked_groups(
    assignments: DataFrame, links: DataFrame, n_sets: int
) -> DataFrame:
    """Merge the ``group`` values connected by ``links``."""
    merged = connected_components(links).toDF("group", "merged")
    joined = lookup_join(
        assignments, merged, ["group"], "left", HotKeys(assignments, ["group"], n_sets)
    )
    regrouped = joined.withColumn("group", coalesce("merged", "group")).drop("merged")
    return materialize(regrouped, "groups")


class _SimilarityIndex:
    """Materialized candidate sets and their block assignments."""

    def __init__(self, docs: DataFrame, similarity: SimilarityConfig):
        use_small_batches(docs.sparkSession)
        width = similarity.shingle_words
        self._ratio = similarity.ratio
        self.rows, n_shingles = materialize_and_count(
            _fingerprint_documents(docs, width), "sizes", col("size")
        )
        exclusive_counts = _count_exclusive_shingles(docs, similarity, n_shingles)
        # Materialize before and after assigning node ids to keep them stable across task retries.
        candidates = materialize(
            _select_candidates(self.rows, exclusive_counts, similarity), "contenders"
        )
        with_node_ids = candidates.withColumn("node", monotonically_increasing_id())
        self._nodes, n_nodes = materialize_and_count(with_node_ids, "nodes")
        sets = materialize(
            _build_candidate_sets(
                docs, broadcast_if_small(self._nodes, n_nodes), width
            ),
            "sets",
        )
        self._sets, self._size = materialize_and_count(
            _sort_tokens_by_frequency(sets, similarity), "sets"
        )
        self._prefixes = materialize(_prefixes(self._sets, similarity), "prefixes")
        self._hot = HotKeys(self._prefixes, ["token"], self._size)
        node_blocks = _homes(self._prefixes, self._hot, self._size, similarity)
        self._homes = materialize(node_blocks, "homes")

    def groups(self) -> DataFrame:
        """Return each indexed set's smallest ``key`` and its connected component as ``group``."""
        sets = self._sets
        node_blocks = self._homes
        n_sets = self._size
        leader_probes = node_blocks.select(
            col("leader").alias("node"), "block"
        ).subtract(node_blocks.drop("leader"))
        links = _probe(sets, node_blocks, leader_probes, spanning_links, self._ratio)
        assignments = _merge_linked_groups(
            node_blocks.withColumn("group", col("node")), links, n_sets
        )

        probes = _find_blocks_to_probe(self._prefixes, self._hot, assignments, n_sets)
        probes, n_probes = materialize_and_count(probes, "visits")
        if n_probes:
            build_side = node_blocks.join(probes.select("block").distinct(), "block")
            links = _probe(
                sets,
                build_side,
                probes,
                spanning_links,
                self._ratio,
                among_residents=False,
            )
            for end in ("a", "b"):
                groups = assignments.select(col("node").alias(end), "group")
                links = (
                    links.join(groups, end)
                    .drop(end)
                    .withColumnRenamed("group", end)
                    .distinct()
                )
            assignments = _merge_linked_groups(
                assignments, links.filter("a != b"), n_sets
            )
        return self._nodes.join(assignments, "node").select("key", "group")

    def links(self, copy_counts: DataFrame) -> DataFrame:
        """Return each indexed set's smallest ``key`` and ``links``, its matches' total ``copies``."""
        weights = self._nodes.join(copy_counts, "key").select("node", "copies")
        # Treat each block as a group so that a cross-block pair is compared in only one block.
        assignments = self._homes.withColumn("group", col("block"))
        probes = _find_blocks_to_probe(
            self._prefixes, self._hot, assignments, self._size
        )
        counts = _probe(
            self._sets.join(weights, "node"),
            assignments,
            probes,
            link_counts,
            self._ratio,
        )
        totals = counts.groupBy(col("a").alias("node")).agg(F.sum("b").alias("links"))
        return self._nodes.join(totals, "node").select("key", "links")


def _compute_components(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's ``key`` and ``size``, plus ``first`` and ``members`` for non-singletons."""
    index = _SimilarityIndex(docs, similarity)
    fingerprints, groups = index.rows, index.groups()

    # Sort null ids last so that a component's id is null only if it has no other id.
    first = F.min(struct(isnull("key.doc_id").alias("is_unnamed"), "key")).alias(
        "first"
    )
    sets = fingerprints.filter("size > 0").groupBy("digest")
    sets = sets.agg(F.min("key").alias("key"), first, count("*").alias("members"))
    sets = sets.join(groups, "key", "left").filter("members > 1 OR group IS NOT NULL")
    sets, n_sets = materialize_and_count(sets.drop("key"), "equal-sets")
    totals = sets.dropna(subset="group").groupBy("group")
    totals = totals.agg(
        F.min("first").alias("group_first"), F.sum("members").alias("total")
    )
    hot = HotKeys(sets, ["group"], n_sets)
    components = lookup_join(sets, totals, ["group"], "left", hot).select(
        "digest",
        coalesce("group_first", "first")["key"].alias("first"),
        coalesce("total", "members").alias("members"),
    )
    components = materialize(components.filter("members > 1"), "classes")
    return lookup_join(fingerprints.drop("owner"), components, ["digest"], "left").drop(
        "digest"
    )


def near_duplicate_components(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size``.

    Each connected component is identified by its smallest non-null id. Null texts and texts without
    words are never linked (see :mod:`fleetglass.llm.shingles`). Matching is by text: duplicate rows
    are linked to each other, while different texts with the same id need not be. Other columns are
    ignored, and empty input returns no rows.
    """
    return _compute_components(docs, similarity).select(
        "key.doc_id",
        col("size").alias("n_shingles"),
        coalesce("first", "key")["doc_id"].alias("component_id"),
        coalesce("members", lit(1)).alias("component_size"),
    )


def count_links(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``n_links``, the number of other rows directly linked to it.

    Edge cases follow :func:`near_duplicate_components`. Links are counted inside the tries and never
    emitted, but unlike finding components, this requires comparing every pair of similar sets.
    """
    index = _SimilarityIndex(docs, similarity)
    copy_counts = index.rows.filter("size > 0").groupBy("digest")
    copy_counts = materialize(
        copy_counts.agg(F.min("key").alias("key"), count("*").alias("copies")), "copies"
    )
    n_links = (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links")
    links_per_set = copy_counts.join(index.links(copy_counts), "key", "left").select(
        "digest", n_links
    )
    links_per_doc = lookup_join(
        index.rows, materialize(links_per_set, "links"), ["digest"], "left"
    )
    return links_per_doc.select(
        "key.doc_id", coalesce("n_links", lit(0)).alias("n_links")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each component, preserving the input columns.

    Rows without words are always kept. Ties on both id and text are broken arbitrarily.
    """
    clustered = _compute_components(docs, similarity).dropna(subset="first")
    keys = clustered.groupBy(
        "key", (col("key") == col("first")).alias("is_first")
    ).count()
    duplicate_keys, n_keys = materialize_and_count(
        keys.filter("NOT is_first OR count > 1"), "surplus"
    )
    unique_docs = exclude_by_key(docs, duplicate_keys, n_keys)
    tied_keys = duplicate_keys.filter("is_first")
    if tied_keys.isEmpty():
        return unique_docs
    key_col = unique_column_name(docs, "_key")
    rank_col = unique_column_name(docs, "_place")
    tied_keys = broadcast_if_small(tied_keys.select(col("key").alias(key_col)), n_keys)
    tied_docs = docs.withColumn(key_col, document_key()).join(
        tied_keys, key_col, "semi"
    )
    return unique_docs.union(
        top_n_per_key(tied_docs, [key_col], [key_col], 1, rank_col).drop(
            key_col, rank_col
        )
    )
