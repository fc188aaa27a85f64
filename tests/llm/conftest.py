import pytest

from tests.llm.corpora import odd_corpus, write_corpus


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory) -> str:
    return odd_corpus(str(tmp_path_factory.mktemp("odd_corpus")))


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory) -> str:
    return write_corpus(str(tmp_path_factory.mktemp("empty_corpus")))


@pytest.fixture(params=["sample_dir", "odd_corpus_dir", "empty_corpus_dir"])
def corpus_dir(request) -> str:
    return request.getfixturevalue(request.param)
