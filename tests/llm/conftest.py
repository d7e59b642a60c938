import pytest

from tests.llm.builders import write_corpus, write_edge_case_corpus


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory):
    return write_edge_case_corpus(tmp_path_factory.mktemp("odd-corpus"))


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(scope="session", params=["odd_corpus", "sample_dir", "empty_corpus"])
def corpus(request):
    """Return a data folder, parametrized over the edge-case, sample and empty corpora."""
    return request.getfixturevalue(request.param)
