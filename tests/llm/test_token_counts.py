"""Automaton token counts match those of a greedy longest-match tokenizer."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from cartlens.llm import queries
from cartlens.llm.token_counts import (
    LongestMatchAutomaton,
    count_tokens,
    read_automaton,
)
from tests.llm.corpora import documents, edge_case_rows, prose, split_into_words
from tests.support import physical_plan

SPELLINGS = st.text("abé", min_size=1, max_size=4)


def greedy_count(word: str, pieces: set[bytes]) -> int:
    encoded, pos, count = f" {word}".encode(), 0, 0
    while pos < len(encoded):
        pos = next(
            end
            for end in range(min(pos + 48, len(encoded)), pos, -1)
            if encoded[pos:end] in pieces
        )
        count += 1
    return count


@given(st.sets(SPELLINGS), st.sets(SPELLINGS), st.text("abé", min_size=1, max_size=12))
@settings(deadline=None, database=None, max_examples=400)
def test_counts_match_wordpiece_tokenizer(prefixes, continuations, word):
    tokens = [*prefixes, *(f"##{piece}" for piece in continuations)]
    model = WordPiece(
        {token: n for n, token in enumerate(["[UNK]", *tokens])}, unk_token="[UNK]"
    )
    expected = [token for token in model.tokenize(word) if token.value != "[UNK]"]
    assert LongestMatchAutomaton.from_word_pieces(tokens).count(word.encode()) == len(
        expected
    )


def test_untokenizable_word_counts_as_one_unknown_token(spark, tmp_path):
    (tmp_path / "vocab.txt").write_text("a\nabcdx\n##b\n##c\n##cdy\n##dz\n")
    counts_df = count_tokens(
        documents(spark, [(1, "abcdz abcz a")]), read_automaton(f"{tmp_path}/vocab.txt")
    )
    assert tuple(counts_df.select("n_words", "n_tokens", "n_unknown").first()) == (
        3,
        6,
        1,
    )


def test_counts_edge_case_and_long_documents_without_truncation(spark, vocabulary):
    rows = [*edge_case_rows(), (1, prose(random.Random(1), 30_000)), (2, "ab" * 50_000)]
    automaton = LongestMatchAutomaton(vocabulary.spellings)
    pieces = set(vocabulary.spellings)
    counts_df = count_tokens(documents(spark, rows, "n_tokens", "other"), automaton)
    assert "Exchange" not in physical_plan(counts_df)
    results = counts_df.collect()
    assert [(row.doc_id, row.text) for row in results] == rows
    for row in results:
        assert row.n_tokens == sum(
            greedy_count(word, pieces) for word in split_into_words(row.text)
        )
        assert (row.n_words, row.n_unknown, row.other) == (
            len(split_into_words(row.text)),
            0,
            "clash",
        )
    assert count_tokens(documents(spark, []), automaton).collect() == []


def test_word_piece_counts_query_covers_every_document(spark, sample_dir):
    counts_df = queries.word_piece_counts(spark, sample_dir).filter(
        "n_tokens >= n_words"
    )
    assert (
        counts_df.count()
        == queries.read_corpus_table(spark, sample_dir, "documents").count()
    )
