"""Fixtures for the tokenizer vocabulary and a reference encoder."""

import pytest
from tokenizers import Tokenizer

from playtrail.llm.tokens import Vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="session")
def plain_ids(vocabulary):
    """Return a function that tokenizes a whole text directly and appends the EOS token ID."""
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
