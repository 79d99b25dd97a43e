"""Text sanitization and whitespace tokenization shared by the operators.

Null text is treated as empty. A word is a run of characters other than ASCII whitespace (space, and
tab through carriage return).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit("")))


def word_count(column: str = "text") -> Column:
    """Count the words in each text."""
    return F.regexp_count(sanitize_text(column), F.lit(WORD_PATTERN)).cast("long")


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all words and the word count of each text."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    lengths = word_lists.value_lengths().to_numpy()
    is_word = pc.binary_length(words).to_numpy() > 0
    empty_token_rows = np.searchsorted(
        np.cumsum(lengths), np.flatnonzero(~is_word), "right"
    )
    return words.filter(is_word), lengths - np.bincount(
        empty_token_rows, minlength=len(texts)
    )


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, dictionary-encoded so each distinct word is processed once."""

    distinct: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split the texts. Word ``i`` is ``distinct[codes[i]]``, from text ``owners[i]``."""
        words, word_counts = split_words(texts)
        encoded = words.dictionary_encode()
        row_indices = np.repeat(np.arange(len(texts)), word_counts)
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy().astype(np.int64),
            row_indices,
            word_counts,
        )

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values within each text."""
        return np.bincount(self.owners, values, len(self.per_text))

    def before(
        self, values: np.ndarray, fill_value: int | bool, distance: int = 1
    ) -> np.ndarray:
        """Lag per-word values by ``distance`` within each text, padding with ``fill_value``."""
        shifted = np.full_like(values, fill_value)
        same_text = self.owners[distance:] == self.owners[:-distance]
        np.copyto(shifted[distance:], values[:-distance], where=same_text)
        return shifted
