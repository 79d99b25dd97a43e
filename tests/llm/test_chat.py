"""Test that chat formatting is lossless and the loss mask covers exactly the training targets.

All turns are synthetic, including those that imitate special tokens.
"""

import random
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartlens.llm.chat import (
    ChatFormat,
    Template,
    audit_conversations,
    format_conversations,
)
from cartlens.llm.vocabulary import resolve_tokenizer_path
from tests.llm.corpora import EDGE_CASE_TEXTS, prose
from tests.support import assert_same_rows, make_df, collect_sorted_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [
    "[INST]",
    "[/INST]",
    "</s>",
    "<|endoftext|>",
    "\\",
    "[",
    "<",
    "/s>",
    "INST]",
    " ",
    "\n",
    "🙂",
    "a",
]
ADVERSARIAL_TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=6).map("".join)


def make_byte_chat_format(**options) -> ChatFormat:
    return ChatFormat(resolve_tokenizer_path("byte_bpe_50k.json"), **options)


@pytest.fixture(scope="module", params=[None, "byte_bpe_50k.tiktoken"])
def chat_format(request):
    return make_byte_chat_format(
        ranks_path=request.param and resolve_tokenizer_path(request.param)
    )


def expected_digests(rows: list[tuple]) -> list[tuple]:
    """Return the expected audit row for each conversation.

    Each row holds the ID, turn count, transcript digest, and length and digest of the loss text.
    """
    results = []
    for conv_id in {row[0] for row in rows}:
        turns = sorted(
            (n is None, n, role or "", text or "")
            for c, n, role, text in rows
            if c == conv_id
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        results.append((conv_id, len(turns), digests[0], len(loss_text), digests[1]))
    return results


@given(
    turns=st.lists(
        st.fixed_dictionaries(
            {
                "role": st.just("assistant") | ADVERSARIAL_TEXTS,
                "text": ADVERSARIAL_TEXTS,
            }
        )
    )
)
@settings(deadline=None, database=None)
def test_text_cannot_inject_special_tokens(chat_format, turns):
    encoded = chat_format.encode(pa.array([turns]))
    decoded = chat_format.decode(
        encoded.field("token_ids"), encoded.field("loss_mask")
    )[0].as_py()
    assert decoded["turns"] == turns
    assert decoded["loss_text"] == "".join(
        t["text"] for t in turns if t["role"] == "assistant"
    )
    assert sum(token >= 50256 for token in encoded[0]["token_ids"].as_py()) == 3 * len(
        turns
    )


def test_formats_edge_cases_and_splits_long_conversations(
    spark, chat_format, as_if_large
):
    rows = [
        (1, n, ("user", "assistant")[n % 2], text)
        for n, text in enumerate(EDGE_CASE_TEXTS + EDGE_CASE_TEXTS[::-1])
    ]
    rows += [
        (2, 0, "assistant", "tie b"),
        (2, 0, "assistant", "tie a"),
        (2, None, None, "last"),
    ]
    rows += [(None, 5, "assistant", "said again")] * 300
    rows += [
        (3, 1, "assistant", prose(random.Random(1), 20_000)),
        (3, 0, "user", "go on"),
    ]
    turns = make_df(spark, TURNS_SCHEMA, rows).selectExpr(
        "*", "1 AS part", "2 AS formatted", "3 AS message"
    )
    parts_df = format_conversations(turns, chat_format, part_bytes=2000)
    assert_same_rows(
        collect_sorted_rows(
            audit_conversations(parts_df, chat_format).drop("formatted_chars")
        ),
        expected_digests(rows),
    )

    parts = parts_df.filter("conv_id IS NULL").orderBy("part").collect()
    unsplit = format_conversations(turns, chat_format).filter("conv_id IS NULL").first()
    assert len(parts) > 5 and unsplit.part is None
    assert [token for part in parts for token in part.token_ids] == unsplit.token_ids


def test_loss_mask_can_include_end_of_turn_token():
    chat_format = make_byte_chat_format(
        template=Template("<|t|>", "<|b|>", "<|e|>"), learn_turn_end=True
    )
    encoded = chat_format.encode(pa.array([[{"role": "assistant", "text": "ok"}]]))[
        0
    ].as_py()
    assert encoded["formatted"] == "<|t|>assistant<|b|>ok<|e|>"
    assert encoded["loss_mask"][-3:] == [False, True, True]


def test_rejects_overlapping_markers():
    with pytest.raises(ValueError, match="cannot be escaped"):
        make_byte_chat_format(template=Template("###", "<|b|>", "<|e|>"))


def test_empty_input_returns_no_rows(spark, chat_format):
    assert (
        audit_conversations(
            format_conversations(make_df(spark, TURNS_SCHEMA, []), chat_format),
            chat_format,
        ).collect()
        == []
    )
