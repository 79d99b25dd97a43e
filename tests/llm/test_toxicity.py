"""The ordinal model recovers known parameters and generalizes to unseen documents."""

import random

import numpy as np
import pytest

from cartlens.llm import queries
from cartlens.llm.linear import SparseRows
from cartlens.llm.toxicity import (
    drop_toxic,
    fit_cumulative_link,
    fit_severity,
    score_toxicity,
)
from tests.llm.corpora import documents, generate_toxic_text, edge_case_rows, prose
from tests.support import make_df

LABELS_SCHEMA = "doc_id long, grade int"


def grade_of(doc_id: int) -> int:
    return max(doc_id % 10 - 6, 0)


def generate_corpus(seed: int, size: int) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (n, generate_toxic_text(rng, 100, (0, 2, 7, 25)[grade_of(n)]))
        for n in range(size)
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (None, 3),
        (0, None),
        (1, -1),
        (9, 0),
        (77_777, 2),
        (10_000, 0),
        (9_999, 0),
        (9_998, 0),
    ]
    labels = make_df(
        spark, LABELS_SCHEMA, [(n, grade_of(n)) for n in range(700)] + edge_cases
    )
    docs = documents(
        spark, generate_corpus(1, 700) + edge_case_rows(), "grade", "features"
    )
    return fit_severity(
        docs, labels.selectExpr("*", "'clash' AS text"), max_examples=600
    )


def test_fit_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(1)
    weights = [1.5, -0.7]
    thresholds = [-1, 0.5, 2]
    values = rng.normal(size=(20_000, 2))
    grades = np.searchsorted(
        thresholds, values @ weights + rng.logistic(size=len(values))
    )
    rows = SparseRows(
        *np.indices(values.shape).reshape(2, -1), values.ravel(), len(values)
    )
    fitted_params = np.concatenate(
        fit_cumulative_link(rows, grades, width=2, penalty=0.1)
    )
    np.testing.assert_allclose(fitted_params, weights + thresholds, atol=0.06)


def test_predicts_grades_for_unseen_documents(spark, model):
    docs = documents(spark, generate_corpus(2, 200), "severity")
    scored = score_toxicity(docs, model).collect()
    assert np.mean([abs(row.severity - grade_of(row.doc_id)) for row in scored]) < 0.1
    assert np.mean([row.grade == grade_of(row.doc_id) for row in scored]) > 0.95
    assert drop_toxic(docs, model).collect() == [
        r for r in docs.collect() if not grade_of(r.doc_id)
    ]


def test_infers_ordinal_grades_from_binary_labels(spark):
    binary_labels = make_df(
        spark, LABELS_SCHEMA, [(n, min(grade_of(n), 1)) for n in range(500)]
    )
    fitted_model = fit_severity(
        documents(spark, generate_corpus(1, 500)), binary_labels
    )
    scored = score_toxicity(
        documents(spark, generate_corpus(2, 200)), fitted_model
    ).toPandas()
    means = scored.groupby(scored.doc_id.map(grade_of)).severity.mean()
    np.testing.assert_allclose(means, [0, 1, 2, 3], atol=0.4)


def test_scores_edge_case_and_long_documents(spark, model):
    rng = random.Random(3)
    long_rows = [
        (1, prose(rng, 50_000)),
        (2, prose(rng, 20_000) + " " + generate_toxic_text(rng, 9000, 900)),
    ]
    scored = score_toxicity(
        documents(spark, long_rows + edge_case_rows(), "grade", "is_toxic"), model
    ).collect()
    assert [(row.doc_id, row.text) for row in scored] == long_rows + edge_case_rows()
    assert [row.doc_id for row in scored if row.is_toxic] == [2]


def test_model_without_training_data_flags_nothing(spark):
    empty_model = fit_severity(documents(spark, []), make_df(spark, LABELS_SCHEMA, []))
    assert (
        drop_toxic(documents(spark, generate_corpus(4, 10)), empty_model).count() == 10
    )
    assert score_toxicity(documents(spark, []), empty_model).collect() == []


def test_holdout_false_positive_rate_and_recall_on_sample_corpus(spark, sample_dir):
    docs, labels = (
        queries.read_corpus_table(spark, sample_dir, name)
        for name in ("documents", "labels")
    )
    fitted_model = fit_severity(docs, labels.where("doc_id % 3 > 0"), grade="toxic")
    scored = (
        score_toxicity(docs, fitted_model)
        .join(labels.where("doc_id % 3 = 0"), "doc_id")
        .toPandas()
    )
    flagged_rate = scored.groupby("toxic").is_toxic.mean()
    assert flagged_rate[0] < 0.02 and flagged_rate[1] > 0.6
