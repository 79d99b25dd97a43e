"""Shared vocabulary fixture for the tokenizer tests."""

import pytest

from cartlens.llm.queries import PIECE_MODEL
from cartlens.llm.vocabulary import read_sentencepiece, resolve_tokenizer_path


@pytest.fixture(scope="session")
def vocabulary():
    return read_sentencepiece(resolve_tokenizer_path(PIECE_MODEL))
