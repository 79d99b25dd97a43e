"""A weakly supervised text quality classifier that needs no labelled data.

Heuristic labellers vote on every document. A label model, fitted to the votes of the whole corpus,
converts each document's votes into the probability that it is high quality. These soft labels train
a logistic regression on hashed features, which also scores texts where labellers abstain or disagree.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.functions.sampling import SEED
from cartlens.llm.batches import (
    to_list_array,
    map_slices,
    to_struct_array,
    with_struct_fields,
)
from cartlens.llm.hashing import hash_strings, splitmix64
from cartlens.llm.labellers import LABELLERS, MIN_WORDS, LabelModel, apply_labellers
from cartlens.llm.linear import (
    SPARSE_ROW_TYPE,
    SparseRows,
    bounded_sample,
    minimize,
    sigmoid,
)
from cartlens.llm.words import Words, sanitize_text

NUM_FEATURES = 2**16


@dataclass(frozen=True)
class QualityModel:
    """A fitted label model and the logistic regression trained on its soft labels."""

    labels: LabelModel
    weights: np.ndarray
    bias: float


def fit_quality(
    docs: DataFrame,
    max_examples: int = 10_000,
    l2_penalty: float = 0.05,
    seed: int = SEED,
) -> QualityModel:
    """Fit a quality classifier on the ``text`` column of a corpus.

    Votes on all documents are aggregated in Spark, and only the distinct vote patterns (at most 3^9)
    are collected. The classifier is trained on the driver on up to ``max_examples`` randomly sampled
    distinct texts, with regularisation strength ``l2_penalty``. An empty corpus produces a model
    that accepts any non-blank text.
    """
    texts = docs.select(sanitize_text().alias("text"))
    votes = map_slices(_compute_votes, "array<tinyint>", "text").alias("votes")
    vote_patterns = texts.select(votes).groupBy("votes").count().toArrow()
    label_model = LabelModel.fit(
        _to_vote_matrix(vote_patterns["votes"]), vote_patterns["count"].to_numpy()
    )

    example_col = map_slices(
        _build_examples, f"votes array<tinyint>, features {SPARSE_ROW_TYPE}", "text"
    )
    sample = bounded_sample(texts, ["text"], max_examples, seed)
    examples = with_struct_fields(sample, example_col).drop("text").toArrow()
    features = SparseRows.from_arrow(examples["features"])
    soft_labels = label_model.posterior(_to_vote_matrix(examples["votes"]))
    bias = np.log(label_model.good_share / (1 - label_model.good_share))

    def loss_fn(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features.times(weights) + bias
        log_loss = np.sum(np.logaddexp(0, logits) - soft_labels * logits)
        gradient = features.gradient(sigmoid(logits) - soft_labels, NUM_FEATURES)
        return (
            log_loss + l2_penalty / 2 * (weights @ weights),
            gradient + l2_penalty * weights,
        )

    return QualityModel(label_model, minimize(loss_fn, np.zeros(NUM_FEATURES)), bias)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``quality``, the probability that the full text is high quality, and an ``is_good`` flag.

    ``is_good`` is true for scores at or above ``threshold``. Shorter texts score closer to the
    corpus prior, but null or blank texts score 0. Rows are scored independently without a shuffle:
    duplicates are preserved, and empty input produces an empty result. Existing ``quality`` and
    ``is_good`` columns are overwritten; all other columns pass through, including nulls.
    """
    scored = docs.withColumn("quality", _quality_score_column(model))
    return scored.withColumn("is_good", F.col("quality") >= threshold)


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that ``score_quality`` would flag as ``is_good``, preserving all columns."""
    return docs.filter(_quality_score_column(model) >= threshold)


def _quality_score_column(model: QualityModel) -> Column:
    weights, bias = model.weights, model.bias

    def score_batch(texts: pa.Array) -> pa.Array:
        features = _extract_features(texts)
        return pa.array(
            np.where(features.lengths() > 0, sigmoid(features.times(weights) + bias), 0)
        )

    return map_slices(score_batch, "double", sanitize_text())


def _compute_votes(texts: pa.Array) -> pa.Array:
    return to_list_array(
        apply_labellers(Words.of(texts)).ravel(), np.full(len(texts), len(LABELLERS))
    )


def _build_examples(texts: pa.Array) -> pa.Array:
    return to_struct_array(
        votes=_compute_votes(texts), features=_extract_features(texts).to_arrow()
    )


def _to_vote_matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(-1, len(LABELLERS))


def _extract_features(texts: pa.Array) -> SparseRows:
    """Return length-normalised hashed feature counts for each text.

    The features cover word shapes, shape bigrams, trailing punctuation and word repetition.
    """
    words = Words.of(texts)
    vocab, word_ids = words.distinct, words.codes
    predicates = pc.utf8_is_lower, pc.utf8_is_upper, pc.utf8_is_title, pc.utf8_is_alnum
    shapes = sum(
        predicate(vocab).to_numpy(False) << bit
        for bit, predicate in enumerate(predicates)
    )[word_ids]
    log_lengths = np.log2(pc.utf8_length(vocab).to_numpy()).astype(int)[word_ids]
    last_chars = pc.utf8_slice_codeunits(vocab, -1)
    punct_hashes = hash_strings(
        pc.if_else(pc.utf8_is_alnum(last_chars), "", last_chars)
    )[word_ids]
    repeats = sum(
        (word_ids == words.before(word_ids, -1, lag)) << lag for lag in range(1, 5)
    )
    families = (
        shapes << 8 | log_lengths,
        shapes << 8 | words.before(shapes, 255),
        punct_hashes,
        repeats,
    )
    hashes = [
        splitmix64(values * len(families) + family_id)
        for family_id, values in enumerate(families)
    ]
    feature_indices = (np.concatenate(hashes) % NUM_FEATURES).astype(int)
    counts = SparseRows.counting(
        np.tile(words.owners, len(families)), feature_indices, len(texts)
    )
    return replace(
        counts, values=counts.values / (words.per_text + MIN_WORDS)[counts.owners]
    )
