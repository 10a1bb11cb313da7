import pytest

from tests.llm.samples import EDGE_CASE_ROWS, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("odd"), documents=EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_tables", "odd_corpus", "empty_corpus"])
def corpus(request):
    return request.getfixturevalue(request.param)
