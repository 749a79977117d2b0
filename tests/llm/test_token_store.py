"""Test packed token shards: bit layout, random access, and round trips against the tokenizer."""

import io
import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from fleetglass.llm import packed_shards, queries
from fleetglass.llm.packed_shards import Shard
from fleetglass.llm.token_store import TokenStore
from fleetglass.llm.word_encoder import text_encoder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows, rows_of


def reference_token_ids(vocab_name, texts):
    tokenizer = Tokenizer.from_file(str(queries.vocabulary_file(vocab_name)))
    tokenizer.encode_special_tokens = True
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 1] for encoding in encodings]


@pytest.mark.parametrize(
    ("size", "bits"),
    [(1, 1), (2, 1), (3, 2), (32_000, 15), (2**16, 16), (2**16 + 1, 17)],
)
def test_required_bits_returns_minimum_width(size, bits):
    assert packed_shards.required_bits(size) == bits


@settings(max_examples=300, deadline=None)
@given(st.integers(1, 32), st.data())
def test_pack_uses_contiguous_little_endian_layout(bits, data):
    ids = data.draw(st.lists(st.integers(0, 2**bits - 1), max_size=40))
    packed = packed_shards.pack(np.array(ids, np.int64), bits)
    expected = sum(token_id << bits * i for i, token_id in enumerate(ids))
    assert packed == expected.to_bytes(-(-bits * len(ids) // 8), "little")
    assert packed_shards.unpack(packed, bits, len(ids)).tolist() == ids


@pytest.mark.parametrize("value", [-1, 8])
def test_pack_rejects_out_of_range_ids(value):
    with pytest.raises(ValueError, match="3 bits"):
        packed_shards.pack(np.array([value]), 3)


def test_range_read_uses_only_overlapping_blocks():
    ids, buffer = np.arange(50) * 101, io.BytesIO()
    packed_shards.write_shard(
        buffer, [None, 0, 7], np.split(ids, [9, 16]), bits=13, block_ids=16
    )
    shard = Shard(io.BytesIO(buffer.getvalue()))
    assert (shard.doc_ids, shard.offsets.tolist()) == ([None, 0, 7], [0, 9, 16, 50])
    for start in range(51):
        for stop in range(start, 51):
            assert shard.read(start, stop).tolist() == ids[start:stop].tolist()
    # Deliberately corrupt the last byte.
    corrupted_shard = Shard(io.BytesIO(buffer.getvalue()[:-1] + b"\xff"))
    assert corrupted_shard.read(0, 48).tolist() == ids[:48].tolist()
    with pytest.raises(ValueError, match="block 3"):
        corrupted_shard.read(47, 49)


@pytest.mark.usefixtures("as_if_large_corpus")
@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path, name, by_word):
    rows = [
        (None, "no id"),
        (-5, "twice"),
        (-5, "twice"),
        *enumerate(EDGE_CASE_TEXTS * 2),
    ]
    store = TokenStore(spark, f"{tmp_path}/a store")
    docs = with_clashing_columns(documents(spark, rows[::-1]), "start", "file")
    store.write(
        docs, queries.vocabulary_file(name), 1, by_word, shard_ids=500, block_ids=64
    )
    expected = reference_token_ids(name, [text for _, text in rows])
    offsets = accumulate(map(len, expected), initial=0)
    stored_rows = [tuple(row) for row in store.read().orderBy("start").collect()]
    assert stored_rows == [
        (doc_id, start, ids) for (doc_id, _), start, ids in zip(rows, offsets, expected)
    ]
    assert rows_of(store.read(range(-5, 2))) == stored_rows[1:5]
    assert store.read(range(900, 990)).isEmpty()


def test_per_word_encoding_matches_full_text_encoding():
    rng = random.Random(1)
    chars = [
        *"abstAZ  ..,!?'7",
        *map(chr, range(0x80, 0x140)),
        *"\u0301\u030c\u2028\x1c\nΣ日",
    ]
    weights = [40] * 15 + [1] * (len(chars) - 15)
    texts = ["".join(rng.choices(chars, weights, k=40)) for _ in range(5000)]
    encode = text_encoder(
        queries.vocabulary_file("word_bpe_49k.json").read_text(), by_word=True
    )
    actual = [[*ids, 1] for ids in encode(pa.array(texts))]
    assert actual == reference_token_ids("word_bpe_49k.json", texts)


def test_store_uses_minimum_bit_width_and_ignores_orphan_files(spark, tmp_path):
    # A synthetic five-word vocabulary, which needs three bits per token ID.
    tokenizer = Tokenizer(models.WordLevel(dict(zip("?.abc", range(5))), unk_token="?"))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.save(f"{tmp_path}/five.json")
    store = TokenStore(spark, f"{tmp_path}/store")
    docs = documents(spark, [(1, "a b c " * 8000)])
    store.write(docs, tmp_path / "five.json", end_id=1)
    (shard_path,) = (tmp_path / "store/shards").iterdir()
    assert 9000 < shard_path.stat().st_size < 9200
    (shard_path.parent / "left-by-a-lost-task.bin").write_bytes(
        shard_path.read_bytes()[:100]
    )
    assert rows_of(store.read()) == [(1, 0, [2, 3, 4] * 8000 + [1])]
    with pytest.raises(FileExistsError):
        store.write(docs, tmp_path / "five.json", end_id=1)


def test_empty_input_creates_empty_store(spark, tmp_path):
    store = TokenStore(spark, str(tmp_path))
    store.write(
        documents(spark, []), queries.vocabulary_file("word_bpe_49k.json"), end_id=1
    )
    assert store.read().isEmpty()


def test_query_matches_full_text_encoding(spark, sample):
    rows = sorted(read_sample_rows(sample, "documents"), key=lambda row: row["doc_id"])
    encoded = reference_token_ids("word_bpe_49k.json", [row["text"] for row in rows])
    expected = [
        (row["doc_id"], start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for row, start, ids in zip(
            rows, accumulate(map(len, encoded), initial=0), encoded
        )
    ]
    assert_same_rows(queries.packed_token_ids(spark, sample), expected)
