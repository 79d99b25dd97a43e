"""Test label model accuracy estimates and quality scoring without ground-truth labels."""

import random

import numpy as np
import pytest

from cartlens.llm import queries
from cartlens.llm.labellers import LabelModel
from cartlens.llm.quality import fit_quality, filter_by_quality, score_quality
from tests.llm.corpora import documents, junk, edge_case_rows, prose, split_into_words


def generate_corpus(seed: int, size: int) -> list[tuple]:
    """Generate ``(doc_id, text)`` rows in which every fifth text is low quality."""
    rng = random.Random(seed)
    return [
        (n, (prose if n % 5 else junk)(rng, rng.randint(30, 300))) for n in range(size)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_quality(
        documents(spark, generate_corpus(1, 600) + edge_case_rows(), "votes", "draw"),
        max_examples=300,
    )


def test_expectation_maximisation_recovers_accuracies():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.5])
    true_labels = np.where(rng.random((100_000, 1)) < 0.7, 1, -1)
    votes = np.where(rng.random((100_000, 5)) < accuracies, true_labels, -true_labels)
    votes[rng.random(votes.shape) < 0.3] = 0
    fitted = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert fitted.good_share == pytest.approx(0.7, abs=0.02)
    np.testing.assert_allclose(fitted.accuracy_on_good, accuracies, atol=0.02)
    np.testing.assert_allclose(fitted.accuracy_on_junk, accuracies, atol=0.02)


def test_filter_removes_unseen_junk_and_preserves_prose(spark, model):
    docs = documents(spark, generate_corpus(2, 200), "quality")
    assert filter_by_quality(docs, model).collect() == [
        row for row in docs.collect() if row.doc_id % 5
    ]


def test_scores_edge_cases_and_long_texts(spark, model):
    rng = random.Random(3)
    long_rows = [
        (1, prose(rng, 100_000)),
        (2, prose(rng, 2000) + " " + junk(rng, 50_000)),
    ]
    scored = score_quality(
        documents(spark, long_rows + edge_case_rows(), "quality", "is_good"), model
    ).collect()
    assert [(row.doc_id, row.text) for row in scored] == long_rows + edge_case_rows()
    assert [row.is_good for row in scored[:2]] == [True, False]
    assert all((row.quality > 0) == bool(split_into_words(row.text)) for row in scored)


def test_filter_preserves_clean_corpus(spark):
    docs = documents(spark, [row for row in generate_corpus(4, 200) if row[0] % 5])
    assert filter_by_quality(docs, fit_quality(docs)).count() == 160


def test_model_fitted_on_empty_corpus_accepts_all_documents(spark):
    empty_model = fit_quality(documents(spark, []))
    assert (
        filter_by_quality(documents(spark, generate_corpus(5, 10)), empty_model).count()
        == 10
    )
    assert score_quality(documents(spark, []), empty_model).collect() == []


def test_query_agrees_with_held_out_labels(spark, sample_dir):
    labels = queries.read_corpus_table(spark, sample_dir, "labels").selectExpr(
        "doc_id", "quality AS label"
    )
    scored = queries.quality_scores(spark, sample_dir).join(labels, "doc_id").toPandas()
    retention_rate = scored.groupby("label").kept.mean()
    assert retention_rate[1] > 0.99 and retention_rate[0] < 0.05
