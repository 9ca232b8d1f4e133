import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from riskloom.llm.tokens import Vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="session")
def word_vocabulary():
    """Load a tokenizer that normalises its input, so words cannot be encoded in isolation."""
    return Vocabulary.load(str(Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json"))


@pytest.fixture(scope="session")
def encode(vocabulary):
    """Return a reference encoder that passes the whole text directly to the tokenizer library."""
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False)
