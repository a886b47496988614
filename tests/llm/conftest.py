import os

import pytest
from tokenizers import Tokenizer

from erario.llm.tokenizer import DEFAULT_VOCABULARY, ByteLevelBpe


@pytest.fixture(scope="session")
def vocabulary():
    return ByteLevelBpe()


@pytest.fixture(scope="session")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
