"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

from hashlib import sha256

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetglass.llm import byte_pairs, queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows, get_physical_plan


@pytest.fixture(scope="module")
def ranks():
    return queries.multilingual_ranks()


@pytest.fixture(scope="module")
def library(ranks):
    pattern = byte_pairs.SPLIT_PATTERN
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def reference_bpe_encode(piece, ranks):
    parts = [piece] if piece in ranks else [bytes([byte]) for byte in piece]
    while pairs := [
        (ranks[a + b], i)
        for i, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in ranks
    ]:
        i = min(pairs)[1]
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return [ranks[part] for part in parts]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.text("ab", max_size=40),
)
def test_merge_piece_matches_reference(merges, piece):
    ranks = {token.encode(): rank for rank, token in enumerate(["a", "b", *merges])}
    assert byte_pairs.merge_piece(piece.encode(), ranks) == reference_bpe_encode(
        piece.encode(), ranks
    )


@pytest.mark.usefixtures("at_each_scale")
def test_edge_case_texts_match_tiktoken_and_round_trip(spark, ranks, library):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "no id")]
    result = byte_pairs.decode(
        byte_pairs.encode(documents(spark, rows), ranks), ranks
    ).collect()
    assert len(result) == len(rows)
    for row in result:
        assert row.token_ids == library.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()


def test_query_matches_tiktoken_without_shuffle(spark, sample, library):
    def build_expected_row(row):
        ids = library.encode_ordinary(row["text"])
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), row["text"])
        )
        return row["doc_id"], len(ids), *digests

    result = queries.byte_pair_round_trip(spark, sample)
    assert_same_rows(
        result, map(build_expected_row, read_sample_rows(sample, "documents"))
    )
    assert "Exchange" not in get_physical_plan(result)


def test_null_or_unknown_token_ids_decode_to_null(spark, ranks):
    token_id_lists = [None, [], [ranks[b"\xc3"]], [-1], [10**6], [ranks[b"a"], None]]
    encoded_df = spark.createDataFrame(
        zip(token_id_lists), "token_ids array<int>"
    ).coalesce(1)
    decoded = [row.decoded for row in byte_pairs.decode(encoded_df, ranks).collect()]
    assert decoded == [None, b"", b"\xc3", None, None, None]


def test_encode_and_check_preserves_columns_and_handles_empty_input(spark, ranks):
    docs = with_clashing_columns(
        documents(spark, [(1, "Hello")]), "token_ids", "_decoded"
    )
    result = byte_pairs.encode_and_check(docs, ranks)
    assert_columns_preserved(result, "_decoded")
    assert result.first().round_trip
    assert byte_pairs.encode_and_check(docs.limit(0), ranks).isEmpty()


def test_rejects_vocabulary_with_missing_bytes(spark):
    with pytest.raises(ValueError, match="256 bytes"):
        byte_pairs.encode(documents(spark, []), {b"a": 0})
