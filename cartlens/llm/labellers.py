"""Heuristic labelling functions that vote on whether a text is prose, and their label model.

The heuristics overlap on purpose: each kind of junk triggers several. Their accuracies can then be
estimated from their agreement, without labelled data (Dawid and Skene, 1979). They suit scripts
that put spaces between words and have capital letters.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartlens.llm.hashing import splitmix64
from cartlens.llm.linear import SparseRows, sigmoid
from cartlens.llm.words import Words

GOOD, ABSTAIN, JUNK = 1, 0, -1

# Thresholds on each labeller's ratio of matching words: (vote junk below, vote good above).
LABELLERS = {
    "plain_words": (0.6, 0.8),
    "lower_case_words": (0.45, 0.6),
    "function_words": (0.06, 0.15),
    "sentence_breaks": (0.005, 0.03),
    "words_without_symbols": (0.7, 0.9),
    "words_ending_in_letters": (0.5, 0.7),
    "words_unlike_the_last_two": (0.7, 0.9),
    "words_used_once": (0.1, 0.2),
    "new_word_pairs": (0.3, 0.5),
}

# Ratios are uninformative for shorter texts, so all labellers abstain.
MIN_WORDS = 12

# Prior pseudo-counts for correct and incorrect votes, also used for good and junk texts.
_PRIOR_RIGHT, _PRIOR_WRONG = 3, 1

# Letters and digits, plus the punctuation normally found inside and around a word in prose.
_PLAIN_WORD_PATTERN = r"^\pP?[\pL\pM\pN'’-]+[\p{Pe}\p{Pf}\"]?\pP?$"


def apply_labellers(words: Words) -> np.ndarray:
    """Return a vote matrix with one row per text and one column per entry in ``LABELLERS``."""
    ratios = _matching_word_ratios(words)
    votes = [
        np.select(
            [ratios[name] < junk_below, ratios[name] > good_above],
            [JUNK, GOOD],
            ABSTAIN,
        )
        for name, (junk_below, good_above) in LABELLERS.items()
    ]
    return np.where(words.per_text >= MIN_WORDS, votes, ABSTAIN).T.astype(np.int8)


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good texts, and each labeller's accuracy on good texts and on junk."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_junk: np.ndarray

    @classmethod
    def fit(
        cls, patterns: np.ndarray, counts: np.ndarray, tolerance: float = 1e-7
    ) -> "LabelModel":
        """Fit the model by expectation-maximisation over distinct vote patterns and their counts.

        Junk of one kind passes the heuristics for other kinds, so labels are not initialised by
        majority vote. Instead, a text starts as junk if it has at least two junk votes.
        """
        good_votes = patterns == GOOD
        junk_votes = patterns == JUNK
        p_good = (junk_votes.sum(axis=1) < 2).astype(float)
        while True:
            good_counts = counts * p_good
            junk_counts = counts * (1 - p_good)
            model = cls(
                good_share=_smoothed_accuracy(good_counts.sum(), junk_counts.sum()),
                accuracy_on_good=_smoothed_accuracy(
                    good_counts @ good_votes, good_counts @ junk_votes
                ),
                accuracy_on_junk=_smoothed_accuracy(
                    junk_counts @ junk_votes, junk_counts @ good_votes
                ),
            )
            prev_p_good = p_good
            p_good = model.posterior(patterns)
            if np.abs(p_good - prev_p_good).max(initial=0) < tolerance:
                return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that a text is good, for each row of votes."""
        good_accuracy = self.accuracy_on_good
        junk_accuracy = self.accuracy_on_junk
        return sigmoid(
            np.log(self.good_share / (1 - self.good_share))
            + (votes == GOOD) @ np.log(good_accuracy / (1 - junk_accuracy))
            + (votes == JUNK) @ np.log((1 - good_accuracy) / junk_accuracy)
        )


def _smoothed_accuracy(correct: np.ndarray, incorrect: np.ndarray) -> np.ndarray:
    return (correct + _PRIOR_RIGHT) / (
        correct + incorrect + _PRIOR_RIGHT + _PRIOR_WRONG
    )


def _matching_word_ratios(words: Words) -> dict[str, np.ndarray]:
    """Return the fraction of words in each text that satisfy each labeller's predicate."""

    def to_token_mask(condition: pa.Array) -> np.ndarray:
        return condition.to_numpy(zero_copy_only=False)[words.codes]

    vocab, codes = words.distinct, words.codes
    first_char = pc.utf8_slice_codeunits(vocab, 0, 1)
    last_char = pc.utf8_slice_codeunits(vocab, -1)
    is_plain = to_token_mask(pc.match_substring_regex(vocab, _PLAIN_WORD_PATTERN))
    is_lower = to_token_mask(pc.and_(pc.utf8_is_lower(vocab), pc.utf8_is_alpha(vocab)))
    ends_sentence = is_plain & to_token_mask(pc.is_in(last_char, pa.array(list(".!?"))))
    trimmed = pc.utf8_trim(vocab, string.punctuation)
    n_trimmed = pc.subtract(pc.binary_length(vocab), pc.binary_length(trimmed))
    masks = {
        "plain_words": is_plain,
        "lower_case_words": is_lower,
        "function_words": is_lower
        & to_token_mask(pc.less_equal(pc.utf8_length(vocab), 3)),
        "sentence_breaks": to_token_mask(pc.utf8_is_upper(first_char))
        & words.before(ends_sentence, False),
        "words_without_symbols": to_token_mask(
            pc.and_(pc.less(n_trimmed, 2), pc.not_equal(trimmed, ""))
        ),
        "words_unlike_the_last_two": (codes != words.before(codes, -1))
        & (codes != words.before(codes, -1, distance=2)),
        "words_ending_in_letters": to_token_mask(pc.utf8_is_alpha(last_char)),
    }
    counts = {name: words.total(mask) for name, mask in masks.items()}
    n_texts = len(words.per_text)
    term_counts = SparseRows.counting(words.owners, codes, n_texts)
    counts["words_used_once"] = np.bincount(
        term_counts.owners, term_counts.values == 1, n_texts
    )
    bigram_hashes = (
        splitmix64(words.before(codes, -1) << 32 | codes) % 2**32
    ).astype(int)
    counts["new_word_pairs"] = SparseRows.counting(
        words.owners, bigram_hashes, n_texts
    ).lengths()
    return {
        name: count / np.maximum(words.per_text, 1) for name, count in counts.items()
    }
