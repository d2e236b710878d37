from pathlib import Path

import pytest

from townmark.llm import bpe
from townmark.llm.merges import Vocabulary


@pytest.fixture(scope="session")
def sample_dir(data_dir) -> Path:
    return data_dir / "sf0.01"


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return bpe.load_vocabulary()


@pytest.fixture(scope="session")
def tokenizer(spark, vocabulary) -> bpe.Tokenizer:
    return bpe.Tokenizer(spark, vocabulary)
