"""Count greedy WordPiece tokens in linear time, without building the token lists.

Implements LinMaxMatch (Song et al., "Fast WordPiece Tokenization", 2021) with a count in place of
each list of popped tokens. The vocabulary is stored as a trie. When the next byte has no edge, a
failure link leads to the node for the suffix that remains after popping the longest matching
pieces, and each node stores how many pieces its link pops. No byte is read twice.
"""

from collections import deque
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cartlens.llm.batches import map_slices, to_struct_array, with_struct_fields
from cartlens.llm.vocabulary import read_sentencepiece
from cartlens.llm.words import Words, sanitize_text

_ROOT, _DEAD_END = 0, -1


class LongestMatchAutomaton:
    """Automaton that counts the pieces in a word. Word-initial pieces start with a space."""

    def __init__(self, pieces: Iterable[bytes]):
        self._edges: list[dict[int, int]] = [{}]
        terminal_nodes = {self._insert(piece) for piece in pieces if piece}
        self._failure = [_DEAD_END] * len(self._edges)
        self._popped = [0] * len(self._edges)
        queue = deque([_ROOT])
        while queue:
            parent = queue.popleft()
            for byte, node in self._edges[parent].items():
                link = (
                    (_ROOT, 1) if node in terminal_nodes else self._fail(parent, byte)
                )
                self._failure[node], self._popped[node] = link
                queue.append(node)

    @classmethod
    def from_word_pieces(
        cls, pieces: Iterable[str], prefix: str = "##"
    ) -> "LongestMatchAutomaton":
        """Build an automaton from WordPiece tokens, where ``prefix`` marks continuation tokens."""
        normalised = (
            p[len(prefix) :] if p.startswith(prefix) else f" {p}" for p in pieces if p
        )
        return cls(piece.encode() for piece in normalised)

    def count(self, word: bytes) -> int:
        """Count a word's pieces by greedy longest match, or return 0 if it cannot be tokenized."""
        edges, node, count = self._edges, _ROOT, 0
        for byte in b" " + word:
            child = edges[node].get(byte)
            if child is None:
                child, n_popped = self._fail(node, byte)
                if child == _DEAD_END:
                    return 0
                count += n_popped
            node = child
        while node > _ROOT:
            node, count = self._failure[node], count + self._popped[node]
        return count if node == _ROOT else 0

    def _insert(self, piece: bytes) -> int:
        node = _ROOT
        for byte in piece:
            node = self._edges[node].setdefault(byte, len(self._edges))
            if node == len(self._edges):
                self._edges.append({})
        return node

    def _fail(self, node: int, byte: int) -> tuple[int, int]:
        """Follow failure links until ``byte`` matches; return the next node and the pop count."""
        n_popped = 0
        while self._failure[node] != _DEAD_END:
            node, n_popped = self._failure[node], n_popped + self._popped[node]
            if byte in self._edges[node]:
                return self._edges[node][byte], n_popped
        return _DEAD_END, 0


def read_automaton(path: str) -> LongestMatchAutomaton:
    """Load an automaton from a SentencePiece ``.model`` or WordPiece file (one token per line)."""
    if path.endswith(".model"):
        return LongestMatchAutomaton(read_sentencepiece(path).spellings)
    return LongestMatchAutomaton.from_word_pieces(
        Path(path).read_text("utf-8").split("\n")
    )


def count_tokens(
    docs: DataFrame, automaton: LongestMatchAutomaton, text_col: str = "text"
) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` to every row, without a shuffle.

    A word that cannot be tokenized counts as one unknown token. Words and texts are never
    truncated, and all three counts are zero for a null or blank text. Rows are processed
    independently, so duplicates are preserved and empty input gives an empty result. Existing
    columns with the output names are overwritten; all others pass through, including nulls.
    """

    def count_batch(texts: pa.Array) -> pa.Array:
        words = Words.of(texts)
        word_bytes = words.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        n_pieces = np.fromiter(
            map(automaton.count, word_bytes), np.int64, len(word_bytes)
        )[words.codes]
        return to_struct_array(
            n_words=words.per_text,
            n_tokens=words.total(np.maximum(n_pieces, 1)).astype(np.int64),
            n_unknown=words.total(n_pieces == 0).astype(np.int64),
        )

    counts = map_slices(
        count_batch,
        "n_words long, n_tokens long, n_unknown long",
        sanitize_text(text_col),
    )
    return with_struct_fields(docs, counts)
