"""Shared fixtures for the test corpus directories."""

import pytest

from tests.llm import corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    return corpus.write_corpus(
        tmp_path_factory.mktemp("odd_corpus"), **corpus.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return corpus.write_corpus(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(scope="session")
def plain_corpus(medium_shop):
    return medium_shop


@pytest.fixture(params=["plain_corpus", "odd_corpus", "empty_corpus"])
def any_corpus(request):
    return request.getfixturevalue(request.param)
