"""Fixtures for the corpus operator tests."""

import os

import pytest
from tokenizers import Tokenizer

from shelfwatch.llm import queries
from tests.support.frames import DataSet


@pytest.fixture(scope="session")
def corpus():
    return DataSet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def tokenizer():
    return queries.load_default_tokenizer()


@pytest.fixture(scope="session")
def library_tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)
    )
