import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from tunerank.llm.vocabulary import DEFAULT_FILE, Vocabulary


@pytest.fixture(scope="session")
def library_tokenizer():
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)))


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary()
