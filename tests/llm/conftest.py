"""Corpus directory fixtures shared by the corpus operator tests."""

from __future__ import annotations

import pytest

from tests.llm.corpus import make_edge_case_tables, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"), **make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(scope="session")
def blank_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A corpus whose rows specify only an ID."""
    tables = dict.fromkeys(make_edge_case_tables(), [(0,), (1,)])
    return write_corpus(tmp_path_factory.mktemp("blank-corpus"), **tables)


@pytest.fixture(params=["sample_dir", "odd_corpus", "blank_corpus", "empty_corpus"])
def corpus(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample, edge-case, ID-only and empty corpora."""
    return request.getfixturevalue(request.param)
