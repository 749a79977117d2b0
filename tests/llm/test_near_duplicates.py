"""Test the prefix-tree similarity join against a brute-force all-pairs comparison."""

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetglass.llm import near_duplicates, queries, queries_sql
from fleetglass.llm.near_duplicates import SimilarityConfig
from fleetglass.llm.prefix_tree import BlockMember, PrefixTree
from fleetglass.llm.shingles import shingle_sets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    assert_columns_preserved,
    documents,
    lowercase_ascii,
    generate_random_words,
    with_clashing_columns,
)
from tests.support import assert_same_rows, rows_of


def get_shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercase_ascii(text))
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    } - {()}


def reference_near_duplicates(rows, similarity):
    sets = [get_shingles(text, similarity.shingle_words) for _, text in rows]
    components = [{n} for n in range(len(rows))]
    for (i, a), (j, b) in combinations(enumerate(sets), 2):
        if (
            a
            and components[i] is not components[j]
            and len(a & b) >= similarity.ratio * len(a | b)
        ):
            merged = components[i] | components[j]
            for n in merged:
                components[n] = merged
    for (doc_id, _), shingles, members in zip(rows, sets, components):
        yield doc_id, len(shingles), min(
            {rows[n][0] for n in members} - {None}, default=None
        ), len(members)


def generate_near_duplicate_corpus(seed):
    """Generate near-threshold clusters, a similarity chain, boilerplate and tiny-vocabulary texts."""
    rng, texts = random.Random(seed), []

    def mutate(words, num_edits):
        positions = rng.sample(range(len(words)), num_edits)
        return [
            rng.choice("xyz") if i in positions else word
            for i, word in enumerate(words)
        ]

    for length in (30, 60, 100, 150):
        base = generate_random_words(rng, length)
        texts += [
            mutate(base, rng.randint(1, 4))[rng.randrange(4) :] for _ in range(40)
        ]
    chain_words = generate_random_words(rng, 300)
    boilerplate = generate_random_words(rng, 70)
    texts += [chain_words[i : i + 60] for i in range(0, 240, 3) if rng.random() < 0.85]
    texts += [
        boilerplate + generate_random_words(rng, rng.randrange(4, 16))
        for _ in range(40)
    ]
    texts += [rng.choices("ab", k=rng.randrange(40)) for _ in range(60)]
    texts += rng.choices(texts, k=20)
    rng.shuffle(texts)
    return [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.text("aAbÄä \t\x0b\x1c ", max_size=25), min_size=1), st.integers(1, 4)
)
def test_shingle_hashing_preserves_intersection_sizes(texts, width):
    hashed = [set(tokens) for tokens in shingle_sets(pa.array(texts), width)]
    unhashed = [get_shingles(text, width) for text in texts]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in unhashed for b in unhashed
    ]


@settings(max_examples=200, deadline=None)
@given(st.randoms(use_true_random=True), st.sampled_from([6, 200]), st.integers(1, 10))
def test_prefix_tree_matches_brute_force(rng, vocab_size, threshold_tenths):
    def make_member(node):
        tokens = [token for token in range(vocab_size) if rng.random() < 0.9][
            : rng.randint(1, vocab_size)
        ]
        return BlockMember(
            0,
            False,
            node,
            len(tokens or [0]) + rng.randrange(3),
            np.array(tokens or [0]),
        )

    def is_similar(a, b):
        overlap = len(np.intersect1d(a.tokens, b.tokens))
        return 10 * overlap >= threshold_tenths * (a.size + b.size - overlap)

    tree = PrefixTree(map(make_member, range(12)))
    probes = list(map(make_member, range(8)))
    actual = [
        (m, p)
        for m, matches in tree.matches(probes, Fraction(threshold_tenths, 10))
        for p in matches
    ]
    pairs = ((m, p) for m in range(12) for p in range(8))
    assert sorted(actual) == [
        (m, p) for m, p in pairs if is_similar(tree.members[m], probes[p])
    ]


@pytest.mark.parametrize(
    ("similarity", "scale"),
    [
        (SimilarityConfig(4, 0.85), "small"),
        (SimilarityConfig(2, 0.45, block_sets=3), "small"),
        (SimilarityConfig(5, 0.8, block_tokens=400, block_sets=8), "large"),
    ],
    ids=["one block", "low threshold", "many blocks"],
)
def test_components_match_brute_force(spark, request, similarity, scale):
    if scale == "large":
        request.getfixturevalue("as_if_large_corpus")
    rows = generate_near_duplicate_corpus(similarity.shingle_words)
    rows += [
        *enumerate(EDGE_CASE_TEXTS * 2, 1000),
        rows[5],
        (None, rows[6][1]),
        (None, "no id"),
        (7, "other"),
    ]
    result = near_duplicates.near_duplicate_components(
        documents(spark, rows), similarity
    )
    assert_same_rows(result, reference_near_duplicates(rows, similarity))


def test_link_counts_match_brute_force(spark):
    rows = [
        *generate_near_duplicate_corpus(3),
        (None, None),
        (None, ""),
        (7, "twice"),
        (7, "twice"),
    ]
    sets = [get_shingles(text, 3) for _, text in rows]
    expected_counts = (
        sum(4 * len(a & b) >= 3 * len(a | b) for b in sets) - 1 if a else 0
        for a in sets
    )
    result = near_duplicates.count_links(
        documents(spark, rows), SimilarityConfig(3, 0.75, block_sets=6)
    )
    assert_same_rows(
        result, [(doc_id, n) for (doc_id, _), n in zip(rows, expected_counts)]
    )


def test_query_matches_reference_sql(spark, sample):
    result = queries.near_duplicates(spark, sample)
    assert_matches_sql(result, sample, queries_sql.COMPONENTS_OF_SIMILAR_TEXTS)


def test_large_component_is_connected_with_few_probes(spark, monkeypatch):
    probe_counts = []
    original_probe = near_duplicates._probe

    def probe_spy(sets, block_assignments, probes, *args, **kwargs):
        probe_counts.append(probes.count())
        return original_probe(sets, block_assignments, probes, *args, **kwargs)

    monkeypatch.setattr(near_duplicates, "_probe", probe_spy)
    base = generate_random_words(random.Random(1), 150)
    rows = [
        (n, " ".join([*base[: n % 150], str(n), *base[n % 150 + 1 :]]))
        for n in range(3000)
    ]
    result = near_duplicates.near_duplicate_components(
        documents(spark, rows), SimilarityConfig(block_sets=100)
    )
    assert rows_of(result.select("component_id", "component_size").distinct()) == [
        (0, 3000)
    ]
    assert sum(probe_counts) < 300


def test_keeps_one_row_per_component_with_inclusive_threshold(spark):
    a, b = (generate_random_words(random.Random(seed), 21) for seed in (1, 2))
    at_threshold = [(4, " ".join(a[:17])), (4, " ".join(a[:17])), (5, " ".join(a[:20]))]
    unmatched = [(1, " ".join(b[:17])), (2, " ".join(b)), (8, None), (8, None), (9, "")]
    docs = with_clashing_columns(
        documents(spark, at_threshold + unmatched), "size", "first", "_place"
    )
    deduplicated_df = near_duplicates.drop_near_duplicates(
        docs, SimilarityConfig(1, 0.85)
    )
    assert deduplicated_df.columns == docs.columns
    assert_columns_preserved(deduplicated_df, "size", "first", "_place")
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"), at_threshold[:1] + unmatched
    )


def test_empty_input_returns_empty_result(spark):
    assert near_duplicates.drop_near_duplicates(documents(spark, [])).isEmpty()
