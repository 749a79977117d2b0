"""Test that operators that number or store rows are deterministic under task retries."""

import random

import pytest

from fleetglass.llm import queries
from fleetglass.llm.near_duplicates import near_duplicate_components
from fleetglass.llm.token_store import TokenStore
from tests.llm.support import documents, generate_random_words
from tests.support import assert_same_rows, inject_task_failures


@pytest.fixture
def docs(spark):
    texts = [
        " ".join(generate_random_words(random.Random(seed), 60)) for seed in range(5)
    ]
    return documents(spark, [(n, f"{texts[n % 5]} {n}") for n in range(30)])


def test_components_are_unaffected_by_task_retries(docs):
    expected = [(n, 57, n % 5, 6) for n in range(30)]
    assert_same_rows(near_duplicate_components(inject_task_failures(docs)), expected)


def test_token_store_is_unaffected_by_task_retries(spark, docs, tmp_path):
    def write_and_read(name, df):
        store = TokenStore(spark, f"{tmp_path}/{name}")
        store.write(
            df, queries.vocabulary_file("byte_bpe_50k.json"), end_id=1, shard_ids=900
        )
        return store.read()

    assert_same_rows(
        write_and_read("retried", inject_task_failures(docs)),
        write_and_read("plain", docs),
    )
