"""Fixtures for running tests against both the small-corpus and large-corpus code paths."""

import pytest

from fleetglass.session import temporarily
from tests.llm.support import LARGE_CORPUS_CONF


@pytest.fixture
def as_if_large_corpus(spark):
    with temporarily(spark, LARGE_CORPUS_CONF):
        yield


@pytest.fixture(params=["small", "large"])
def at_each_scale(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large_corpus")


@pytest.fixture
def sample(data_dirs):
    return data_dirs["sample"]
