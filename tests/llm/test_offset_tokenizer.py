"""Test that using a rank file does not change token IDs or offsets. All texts are synthetic."""

import pickle

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartlens.llm.offset_tokenizer import OffsetTokenizer
from cartlens.llm.vocabulary import resolve_tokenizer_path

FRAGMENTS = ["</s>", "<|endoftext|>", " ", "\n", "\t", "\xa0"]
FRAGMENTS += ["'s", "the", "12", "é", "語", "🙂", "\0"]


def tokenizer(ranks_name: str | None = None) -> OffsetTokenizer:
    ranks_path = ranks_name and resolve_tokenizer_path(f"{ranks_name}.tiktoken")
    return OffsetTokenizer(
        resolve_tokenizer_path("byte_bpe_50k.json"), ["</s>"], ranks_path
    )


@pytest.fixture(scope="module")
def both():
    return tokenizer(), tokenizer("byte_bpe_50k")


def assert_tokenizers_agree(
    tokenizers: tuple[OffsetTokenizer, OffsetTokenizer], text: str
) -> None:
    (ids, spans), (tiktoken_ids, tiktoken_spans) = (
        tok.encode(text) for tok in tokenizers
    )
    assert np.array_equal(ids, tiktoken_ids) and np.array_equal(spans, tiktoken_spans)
    assert [tok.decode(ids) for tok in tokenizers] == [text, text]


@given(fragments=st.lists(st.sampled_from(FRAGMENTS)))
@settings(deadline=None, database=None, max_examples=500)
def test_both_encoders_agree(both, fragments):
    assert_tokenizers_agree(both, "".join(fragments))


@pytest.mark.parametrize("character", [" ", "a"])
def test_encodes_very_long_character_run_without_truncation(both, character):
    assert_tokenizers_agree(both, f"x {character * 1_100_000}y")


def test_tokenizer_is_picklable_after_use(both):
    assert_tokenizers_agree(both, "here")
    assert_tokenizers_agree(pickle.loads(pickle.dumps(both)), "and there")


def test_rejects_ranks_from_different_vocabulary():
    with pytest.raises(ValueError, match="vocabulary"):
        tokenizer("byte_bpe_multi_50k")
