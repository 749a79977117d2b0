"""Tests for the prefix-filtered decontamination join against a sliding-window reference."""

import math
import random
import re

import pytest

from fleetglass.llm import decontamination, queries, queries_sql
from fleetglass.llm.decontamination import OverlapConfig
from fleetglass.schemas import BIGINT, STRING, columns
from fleetglass.session import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    assert_columns_preserved,
    documents,
    lowercase_ascii,
    with_clashing_columns,
)
from tests.support import assert_same_rows, rows_of


def benchmark(spark, rows):
    return create_small_dataframe(spark, rows, columns(item_id=BIGINT, text=STRING))


def tokenize_words(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text)))


def runs(words, length):
    return [
        words[start : start + length]
        for start in range(max(len(words) - length + 1, 1))
    ]


def reference_contamination(text, items, overlap):
    words = tokenize_words(text)
    hit_positions = set()
    leaked_ids = set()
    for item_id, item_words in (
        (item_id, tokenize_words(item)) for item_id, item in items
    ):
        for passage in filter(
            None, runs(item_words, overlap.passage_words or len(item_words))
        ):
            shingles = set(runs(passage, overlap.shingle_words))
            for start in range(len(words) - len(passage) + 1):
                window = words[start : start + len(passage)]
                num_shared = len(
                    shingles.intersection(runs(window, overlap.shingle_words))
                )
                is_contained = num_shared >= math.ceil(
                    overlap.containment * len(shingles) - 1e-9
                )
                if window == passage if overlap.is_verbatim else is_contained:
                    hit_positions.update(range(start, start + len(passage)))
                    leaked_ids.add(item_id)
    return len(words), len(hit_positions), sorted(leaked_ids - {None})


@pytest.mark.usefixtures("at_each_scale")
@pytest.mark.parametrize(
    "overlap",
    [OverlapConfig(), OverlapConfig(None, 0.6, 3)],
    ids=["verbatim", "contained"],
)
def test_contamination_matches_sliding_window_reference(spark, overlap):
    rng = random.Random(5)

    def generate_words(length):
        return rng.choices(["a", "B", "b", "é", "É", "7", "c"], k=length)

    def join_words(words):
        return "".join(word + rng.choice([" ", ", ", "\n", "_", "-"]) for word in words)

    sources = [generate_words(n) for n in (4, 5, 9, 10, 11, 16, 25)] + [
        ["solo"],
        ["x", "y"],
        ["q"] * 12,
    ]
    items = [(n * 5, join_words(words)) for n, words in enumerate(sources)]
    items += [items[3], (99, items[4][1]), (100, None), (101, "?!"), (None, "no id")]
    rows = [
        (None, "No ID solo"),
        (7, "solo"),
        (7, "solo"),
        *enumerate(EDGE_CASE_TEXTS[:-1], 100),
    ]
    for doc_id in range(70):
        excerpt = rng.choice(sources)[rng.choice([0, 0, 1, 3]) :][
            : rng.choice([9, 10, 12, 30])
        ]
        mutated = [word if rng.random() < 0.96 else "other" for word in excerpt]
        rows.append(
            (
                doc_id,
                join_words(
                    [
                        *generate_words(rng.randrange(3)),
                        *mutated,
                        *generate_words(rng.randrange(30)),
                    ]
                ),
            )
        )
    result = decontamination.measure_contamination(
        documents(spark, rows), benchmark(spark, items), overlap
    )
    expected = [
        (doc_id, *reference_contamination(text, items, overlap))
        for doc_id, text in rows
    ]
    assert_same_rows(result.select("doc_id", "n_words", "n_hit", "item_ids"), expected)
    assert 20 < sum(n_hit > 0 for _, _, n_hit, _ in expected) < len(rows)


def test_query_matches_reference_sql(spark, sample):
    result = queries.benchmark_contamination(spark, sample)
    assert_matches_sql(result, sample, queries_sql.WORDS_IN_BENCHMARK_PASSAGES)


def test_common_phrase_generates_no_candidates(spark, monkeypatch):
    captured_candidates = []
    original_stretches = decontamination._stretches

    def capture_candidates(docs, candidates):
        captured_candidates.extend(candidates.collect())
        return original_stretches(docs, candidates)

    monkeypatch.setattr(decontamination, "_stretches", capture_candidates)
    item = "which of the following is the heaviest of these metals"
    rows = [
        (n, f"which of the following is the best for case {n} in the end")
        for n in range(50)
    ]
    leaks = decontamination.find_leaks(
        documents(spark, [*rows, (50, f"So: {item}")]), benchmark(spark, [(1, item)])
    )
    assert rows_of(leaks.select("key.doc_id", "item_id", "start", "length")) == [
        (50, 1, 1, 10)
    ]
    assert len(captured_candidates) == 1


def test_removes_only_row_with_leak_at_end_of_long_text(spark):
    rows = [
        (1, EDGE_CASE_TEXTS[-1] + "the answer is 42"),
        (1, EDGE_CASE_TEXTS[-1]),
        (2, None),
        (2, None),
    ]
    docs = with_clashing_columns(documents(spark, rows), "words", "item_id", "n_hit")
    clean_df = decontamination.decontaminate(
        docs, benchmark(spark, [(1, "The answer is: 42.")])
    )
    assert_columns_preserved(clean_df, "words", "item_id", "n_hit")
    assert clean_df.columns == docs.columns
    assert_same_rows(clean_df.select("doc_id", "text"), rows[1:])


def test_empty_tables_have_no_leaks(spark):
    docs = documents(spark, [(1, "two words")])
    items = benchmark(spark, [(1, "two words")])
    result = decontamination.measure_contamination(docs, items.limit(0))
    assert rows_of(result.select("n_words", "n_hit", "item_ids")) == [(2, 0, [])]
    assert decontamination.measure_contamination(docs.limit(0), items).isEmpty()
