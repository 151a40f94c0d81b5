import pytest

from tablewright.llm.tokenization import Vocabulary


@pytest.fixture(scope="session")
def vocabulary(spark):
    return Vocabulary.load(spark)
