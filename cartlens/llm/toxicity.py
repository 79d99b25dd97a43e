"""Toxicity grading with cumulative-link ordinal regression (McCullagh, 1980).

Grade 0 is clean and higher grades are more severe. One weight per term gives each text a latent
score, and ``P(grade > k) = sigmoid(score - threshold[k])`` with ascending thresholds. All grades
share the weights, so even the rare severe grades benefit from every training example.

Terms are words and their prefixes, which approximate stems. Only terms associated with toxic texts
get a weight, so benign words cannot offset insults.
"""

import string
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
from cartlens.llm.hashing import hash_strings
from cartlens.llm.linear import (
    SPARSE_ROW_TYPE,
    SparseRows,
    bounded_sample,
    minimize,
    sigmoid,
)
from cartlens.llm.words import Words, sanitize_text
from cartlens.sources.scratch import materialize, release

_STEM_LENGTHS = (4, 6)

# Smoothing added to each text's word count, so that one word cannot dominate a very short text.
_EXTRA_WORDS = 50


@dataclass(frozen=True)
class Lexicon:
    """Hashes of the selected terms and their toxic-to-clean log-count ratios (``leanings``)."""

    terms: np.ndarray
    leanings: np.ndarray

    def features(self, texts: pa.Array) -> SparseRows:
        """Compute ``log_ratio * (1 + ln(count)) / sqrt(smoothed_length)`` per text and term."""
        words = Words.of(texts)
        terms = _hash_terms(words)
        term_indices = (
            pc.index_in(terms.ravel(), pa.array(self.terms)).fill_null(-1).to_numpy()
        )
        feature_indices = term_indices.reshape(terms.shape)[words.codes]
        hits = np.nonzero(feature_indices >= 0)
        counts = SparseRows.counting(
            words.owners[hits[0]], feature_indices[hits], len(texts)
        )
        length_norm = np.sqrt(1 + words.per_text / _EXTRA_WORDS)[counts.owners]
        values = self.leanings[counts.slots] * (1 + np.log(counts.values)) / length_norm
        return replace(counts, values=values)


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal model with one weight per lexicon term and one threshold between adjacent grades."""

    lexicon: Lexicon
    weights: np.ndarray
    thresholds: np.ndarray

    def judge(self, texts: pa.Array) -> pa.Array:
        """Predict the expected grade, the median grade and ``P(grade > 0)`` for each text."""
        scores = self.lexicon.features(texts).times(self.weights)
        exceedance_probs = sigmoid(scores[:, None] - self.thresholds)
        return to_struct_array(
            severity=exceedance_probs.sum(axis=1),
            grade=(exceedance_probs > 0.5).sum(axis=1, dtype=np.int32),
            toxic_probability=exceedance_probs[:, 0].copy(),
        )


def fit_severity(
    docs: DataFrame,
    labels: DataFrame,
    grade: str = "grade",
    n_toxic_grades: int = 3,
    max_examples: int = 20_000,
    max_terms: int = 20_000,
    penalty: float = 0.1,
    seed: int = SEED,
) -> SeverityModel:
    """Fit a severity model from ``labels``, which has a ``doc_id`` and an integer ``grade`` column.

    The model is fitted on the full texts of up to ``max_examples`` randomly sampled labelled ids.
    Spark selects the ``max_terms`` most discriminative terms; only their counts are collected. If
    the labels are binary, the positive texts are ranked by the density of those terms and split
    into ``n_toxic_grades`` equal-sized grades.

    Labels with a null id, a null or negative grade or no matching document are ignored. Duplicate
    ids resolve to the highest grade and the last text in sort order. With no toxic examples, the
    model classifies every text as clean.
    """
    valid_labels = labels.select(
        "doc_id", F.col(grade).cast("int").alias("grade")
    ).filter("grade >= 0")
    max_grades = (
        valid_labels.dropna().groupBy("doc_id").agg(F.max("grade").alias("grade"))
    )
    sampled_labels = F.broadcast(
        bounded_sample(max_grades, ["doc_id"], max_examples, seed)
    )
    labelled = docs.select("doc_id", sanitize_text().alias("text")).join(
        sampled_labels, "doc_id"
    )
    examples = materialize(
        labelled.groupBy("doc_id", "grade").agg(F.max("text").alias("text"))
    )

    lexicon = _build_lexicon(examples, max_terms)
    features_col = map_slices(
        lambda texts: lexicon.features(texts).to_arrow(), SPARSE_ROW_TYPE, "text"
    )
    collected = examples.select(
        "doc_id", "grade", features_col.alias("features")
    ).toArrow()
    release(examples)
    collected = collected.sort_by("doc_id")
    features = SparseRows.from_arrow(collected["features"])
    grades = collected["grade"].to_numpy()
    if grades.max(initial=0) == 1:
        grades = _flags_to_grades(
            grades, features.times(lexicon.leanings), n_toxic_grades
        )
    return SeverityModel(
        lexicon, *fit_cumulative_link(features, grades, len(lexicon.terms), penalty)
    )


def score_toxicity(
    docs: DataFrame, model: SeverityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``severity`` (the expected grade), ``grade``, ``toxic_probability`` and ``is_toxic``.

    A text is toxic if its probability is strictly greater than ``threshold``. Texts are never
    truncated, and a null or blank text gets the clean baseline score. Rows are scored independently
    without a shuffle, so duplicates are preserved and empty input gives an empty result. Existing
    columns with the output names are overwritten; all others pass through, including nulls.
    """
    scored = with_struct_fields(docs, _prediction_column(model))
    return scored.withColumn("is_toxic", F.col("toxic_probability") > threshold)


def drop_toxic(
    docs: DataFrame, model: SeverityModel, threshold: float = 0.5
) -> DataFrame:
    """Drop the rows that ``score_toxicity`` would flag as toxic, leaving all columns unchanged."""
    return docs.filter(_prediction_column(model)["toxic_probability"] <= threshold)


def fit_cumulative_link(
    features: SparseRows, grades: np.ndarray, width: int, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the shared weights and ascending thresholds by penalised maximum likelihood."""
    # Append a clean example with no features to anchor the scale if there are no clean examples.
    features, grades = replace(features, height=features.height + 1), np.append(
        grades, 0
    )
    n_thresholds = max(grades.max(), 1)
    penalties = np.repeat([penalty, 1e-3], [width, n_thresholds])

    def unpack_thresholds(parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the thresholds and their gaps. Exponentiated gaps keep thresholds ascending."""
        gaps = np.exp(parameters[width + 1 :])
        return parameters[width] + np.append(0, np.cumsum(gaps)), gaps

    def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        thresholds, gaps = unpack_thresholds(parameters)
        bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
        scores = features.times(parameters)
        low = bounds[grades] - scores
        high = bounds[grades + 1] - scores
        # Factor sigmoid(high) - sigmoid(low) into a product to avoid catastrophic cancellation.
        gap_factor = -np.expm1(low - high)
        nll = np.sum(np.logaddexp(0, -high) + np.logaddexp(0, low) - np.log(gap_factor))
        grad_low = sigmoid(low) + 1 / gap_factor - 1
        grad_high = sigmoid(high) - 1 / gap_factor
        grad_bounds = np.bincount(grades, grad_low, n_thresholds + 2)
        grad_bounds += np.bincount(grades + 1, grad_high, n_thresholds + 2)
        grad_gaps = np.cumsum(grad_bounds[-2:0:-1])[::-1] * np.append(1, gaps)
        gradient = np.concatenate(
            [features.gradient(-grad_low - grad_high, width), grad_gaps]
        )
        return nll + penalties @ parameters**2 / 2, gradient + penalties * parameters

    fitted = minimize(loss_and_gradient, np.zeros(width + n_thresholds))
    return fitted[:width], unpack_thresholds(fitted)[0]


def _prediction_column(model: SeverityModel) -> Column:
    schema = "severity double, grade int, toxic_probability double"
    return map_slices(model.judge, schema, sanitize_text())


def _hash_terms(words: Words) -> np.ndarray:
    """Hash each distinct word and its stems, after lower-casing and trimming punctuation."""
    normalised = pc.utf8_trim(
        pc.utf8_lower(words.distinct), string.punctuation + "¡¿«»„“”‘’…"
    )
    stems = (
        hash_strings(pc.utf8_slice_codeunits(normalised, 0, n)) + n
        for n in _STEM_LENGTHS
    )
    return np.column_stack([hash_strings(normalised), *stems]).view(np.int64)


def _distinct_terms(texts: pa.Array) -> pa.Array:
    words = Words.of(texts)
    terms, codes = np.unique(_hash_terms(words), return_inverse=True)
    term_counts = SparseRows.counting(
        words.owners[:, None], codes[words.codes], len(texts)
    )
    return to_list_array(terms[term_counts.slots], term_counts.lengths())


def _build_lexicon(examples: DataFrame, max_terms: int) -> Lexicon:
    """Select terms with a much higher relative document frequency in toxic than in clean texts."""
    is_toxic = F.col("grade") > 0
    class_counts = F.count_if(is_toxic).alias("toxic"), F.count_if(~is_toxic).alias(
        "clean"
    )
    n_toxic, n_clean = examples.agg(*class_counts).first()
    clean_per_toxic = (n_clean + 1) / (n_toxic + 1)
    terms = F.explode(map_slices(_distinct_terms, "array<long>", "text")).alias("term")
    doc_frequencies = examples.select("grade", terms).groupBy("term").agg(*class_counts)
    # Additive smoothing: one toxic pseudo-count per term and a proportional number of clean ones.
    log_ratio = F.log(
        (F.col("toxic") + 1) / (F.col("clean") / clean_per_toxic + 1)
    ).alias("leaning")
    toxic_terms = doc_frequencies.select("term", log_ratio).filter("leaning > 1")
    top_terms = (
        toxic_terms.orderBy(F.desc("leaning"), "term").limit(max_terms).toArrow()
    )
    return Lexicon(top_terms["term"].to_numpy(), top_terms["leaning"].to_numpy())


def _flags_to_grades(
    flags: np.ndarray, densities: np.ndarray, n_grades: int
) -> np.ndarray:
    flagged = np.flatnonzero(flags)
    ranked = flagged[np.argsort(densities[flagged], kind="stable")]
    grades = flags.copy()
    grades[ranked] = 1 + np.arange(len(ranked)) * n_grades // len(ranked)
    return grades
