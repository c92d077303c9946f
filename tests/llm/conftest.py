import pytest

from tests.llm.corpora import tokenizer_path


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return tokenizer_path()
