"""Test toxicity scoring. The insults and misspellings in this file are synthetic test data."""

import random
import zlib
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetglass.llm import queries, toxicity
from fleetglass.llm.abusive_terms import AIMED, QUOTED, REPORTED
from fleetglass.llm.fuzzy_terms import MAX_TERM_LENGTH, TermTrie
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    held_out_accuracy,
    labels,
    generate_random_words,
    with_clashing_columns,
)
from tests.support import get_physical_plan


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def scored(spark, texts, model):
    return (
        toxicity.score_toxicity(documents(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )


@settings(max_examples=300, deadline=None)
@given(
    st.dictionaries(
        st.text("abé😀", min_size=1, max_size=6), st.integers(0, 2), max_size=8
    ),
    st.lists(st.text("abcé😀", max_size=9), max_size=20),
)
def test_trie_lookup_matches_brute_force_edit_distance(terms, words):
    term_ids, edits = TermTrie(terms).nearest(pa.array(words, pa.string()))
    for word, term_id, distance in zip(words, term_ids, edits):
        candidates = [(edit_distance(word, term), k) for k, term in enumerate(terms)]
        candidates = [
            (d, k)
            for (d, k), max_edits in zip(candidates, terms.values())
            if d <= max_edits
        ]
        assert (distance, term_id) == min(candidates) if candidates else term_id == -1


def test_max_length_term_matches_with_two_insertions():
    term = "ab" * 14 + "c"
    term_ids, edits = TermTrie({term: 2}).nearest(pa.array([term + "xx", term + "xxx"]))
    assert (len(term), term_ids.tolist(), edits[0]) == (MAX_TERM_LENGTH, [0, -1], 2)
    with pytest.raises(ValueError):
        TermTrie({term + "x": 0})


def test_detects_misspelled_terms(spark):
    texts = [
        "what an IDI0T!!!",
        "so stupiid",
        "(id!ot)",
        "well,morron",
        "a calm remark",
    ]
    rows = scored(spark, texts, toxicity.untrained_model())
    assert [[(match.term, match.edits) for match in row.matches] for row in rows] == [
        [("idiot", 1)],
        [("stupid", 1)],
        [("idiot", 1)],
        [("moron", 1)],
        [],
    ]
    assert [row.score >= 0.7 for row in rows] == [True] * 4 + [False]


def test_distinguishes_quotation_from_abuse(spark):
    expected_factors = {
        "you are an idiot": AIMED,
        "such an idiot": 1.0,
        'The sign read "you are an idiot, go home" in red.': QUOTED,
        "Is 'idiot' ever polite?": QUOTED,
        "Il cite « un idiot fini » ici.": QUOTED,
        "Someone called me an idiot": REPORTED,
        '"Hello" idiot "goodbye"': 1.0,
        'An "open quote and then idiot': 1.0,
        "idiot": 1.0,
        'you" began the next text': None,
    }
    rows = scored(spark, expected_factors, toxicity.untrained_model())
    assert [row.matches[0].context if row.matches else None for row in rows] == list(
        expected_factors.values()
    )
    assert [row.score >= 0.7 for row in rows] == [
        (factor or 0) >= 1 for factor in expected_factors.values()
    ]


@pytest.mark.usefixtures("as_if_large_corpus")
def test_learns_toxic_terms_and_benign_near_matches(spark):
    rng = random.Random(1)
    vocabulary = generate_random_words(rng, 200)

    def make_text(*extra_words):
        return " ".join([*rng.choices(vocabulary, k=rng.randint(10, 40)), *extra_words])

    texts = [
        make_text("zorblat") if n % 4 == 0 else make_text("idiom") for n in range(200)
    ]
    labels_df = labels(spark, [(n, int(n % 4 == 0)) for n in range(200)])
    model = toxicity.fit_toxicity_model(documents(spark, enumerate(texts)), labels_df)
    assert model.lexicon.terms.keys() == {"zorblat", *toxicity.SEED_TERMS}
    unseen = [
        make_text("zorblat"),
        make_text("Zorbl4t."),
        make_text("idiom"),
        make_text('"zorblat"'),
        make_text(),
    ]
    assert [row.score >= 0.7 for row in scored(spark, unseen, model)] == [True] * 2 + [
        False
    ] * 3


def test_detects_misspelled_term_with_many_benign_near_matches(spark):
    rng = random.Random(2)
    vocabulary = generate_random_words(rng, 200)
    benign_words = ["lower", "lover", "loses", "closer", "laser", "poser"]

    def make_text(word):
        return " ".join([*rng.choices(vocabulary, k=20), word])

    texts = [
        make_text("loser" if n % 4 == 0 else rng.choice(benign_words))
        for n in range(200)
    ]
    labels_df = labels(spark, [(n, int(n % 4 == 0)) for n in range(200)])
    model = toxicity.fit_toxicity_model(documents(spark, enumerate(texts)), labels_df)
    # The misspelling is synthetic test data.
    exact, misspelled, *benign_rows = scored(
        spark, map(make_text, ["loser", "l0ser", *benign_words]), model
    )
    assert [(match.term, match.edits) for match in misspelled.matches] == [("loser", 1)]
    weight_ratio = misspelled.matches[0].weight / exact.matches[0].weight
    assert weight_ratio == pytest.approx(1 / (1 + len(benign_words)))
    assert 0 < misspelled.score < exact.score
    assert [(row.matches, row.score) for row in benign_rows] == [([], 0)] * len(
        benign_words
    )


def test_scores_held_out_documents_accurately_without_shuffle(spark, sample):
    larger_sample_dir = str(Path(sample).with_name("sf0.1"))
    result = queries.toxicity_scores(spark, larger_sample_dir)
    rows = result.collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    clean_accuracy, toxic_accuracy = held_out_accuracy(rows, larger_sample_dir, "toxic")
    assert clean_accuracy >= 0.99 and toxic_accuracy >= 0.85
    assert "Exchange" not in get_physical_plan(result)


@pytest.mark.parametrize("given", [[], [(1, 0)], [(0, 0), (1, 1)]])
def test_scores_edge_case_rows_with_insufficient_labels(spark, given):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, EDGE_CASE_TEXTS[-1] + "idiot"),
        (None, EDGE_CASE_TEXTS[-1] + "idiot"),
    ]
    docs = with_clashing_columns(
        documents(spark, rows), "score", "matches", "_found", "label"
    )
    model = toxicity.fit_toxicity_model(docs, labels(spark, given))
    result = toxicity.score_toxicity(docs, model)
    assert_columns_preserved(result, "_found", "label")
    assert [
        row.score >= 0.7 if row.matches else row.score for row in result.collect()
    ] == ([0] * len(EDGE_CASE_TEXTS) + [True] * 2)
    assert toxicity.score_toxicity(docs.limit(0), model).isEmpty()
