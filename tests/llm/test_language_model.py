"""Test the blocked sampler against sequential Gibbs sampling and check model predictions."""

import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartlens.llm import pitman_yor, queries
from cartlens.llm.language_model import Sampling, score_documents
from cartlens.llm.pitman_yor import STRENGTH_GRID, PitmanYorParams
from tests.llm.corpora import (
    assert_matches_reference_sql,
    documents,
    edge_case_rows,
    split_into_words,
)
from tests.support import assert_same_rows

FAST_SAMPLING = Sampling(burn_in=0, samples=1)


def seat_customer(
    rng: random.Random, tables: list[int], params: PitmanYorParams, parent_prob: float
) -> None:
    """Seat one customer at an existing or new table (a Chinese restaurant process step)."""
    weights = [size - params.discount for size in tables]
    weights.append((params.strength + params.discount * len(tables)) * parent_prob)
    tables.append(0)
    tables[rng.choices(range(len(tables)), weights)[0]] += 1
    tables[:] = filter(None, tables)


def test_blocked_sampler_matches_sequential_gibbs_sampler():
    params = PitmanYorParams(discount=0.6, strength=2.0)
    num_customers = 7
    parent_prob = 0.4
    rng = random.Random(1)
    tables = [num_customers]
    histogram = Counter()
    for _ in range(100_000):
        tables[rng.choices(range(len(tables)), tables)[0]] -= 1
        tables = list(filter(None, tables))
        seat_customer(rng, tables, params, parent_prob)
        histogram[len(tables)] += 1

    np_rng = np.random.default_rng(1)
    chains = np.ones(50_000, int)
    for _ in range(10):
        new_table_weight = params.draw_openness(chains, np_rng) * parent_prob
        chains = params.draw_tables(
            np.full(len(chains), num_customers), new_table_weight, np_rng
        )
    for count in range(1, num_customers + 1):
        assert np.mean(chains == count) == pytest.approx(
            histogram[count] / histogram.total(), abs=0.015
        )


@pytest.mark.parametrize("appeal", [0.01, 3, 300, 1e6])
@pytest.mark.parametrize("discount", [0.2, 0.85])
def test_large_count_approximation_matches_exact_sampler(monkeypatch, discount, appeal):
    draw_args = np.full(4000, 300), np.full(4000, appeal), np.random.default_rng(1)
    approximate = PitmanYorParams(discount).draw_tables(*draw_args)
    monkeypatch.setattr(pitman_yor, "_EXACT_CUSTOMERS", 300)
    exact = PitmanYorParams(discount).draw_tables(*draw_args)
    assert approximate.mean() == pytest.approx(exact.mean(), abs=0.05 + exact.std() / 4)
    assert approximate.std() == pytest.approx(exact.std(), abs=0.25, rel=0.1)


def test_recovers_strength_from_simulated_data():
    params = PitmanYorParams(discount=0.5, strength=16.0)
    rng = random.Random(2)
    restaurants = [[] for _ in range(100)]
    for tables in restaurants * 80:
        seat_customer(rng, tables, params, 1.0)
    fit = params.strength_fit(
        np.full(100, 80), np.array([len(tables) for tables in restaurants])
    )
    assert STRENGTH_GRID[fit.argmax()] == 16


def test_counts_are_exact_and_word_order_is_learned(spark):
    rng = random.Random(3)

    def generate_cyclic_text(length: int) -> str:
        start = rng.randrange(20)
        return " ".join(f"W{n % 20}" for n in range(start, start + length))

    rows = [(n, generate_cyclic_text(30)) for n in range(300)] + [
        (300, generate_cyclic_text(50_000)),
        *edge_case_rows(),
    ]
    rows += [(-1, "w1 w2 w3 w4"), (-2, "w4 w3 w2 w1"), (-3, "w1 unseen"), (-4, None)]
    docs = documents(spark, rows, "held_out", "score", "to")
    scored = score_documents(
        docs, F.col("doc_id") < 0, Sampling(1, 2), shard_bytes=20_000
    ).collect()

    tokenized = [
        (n, n is not None and n < 0, [*split_into_words(text, lower=True), None])
        for n, text in rows
    ]
    counts = Counter(
        token for _, held_out, tokens in tokenized if not held_out for token in tokens
    )
    total = counts.total()

    def score_unigrams(tokens: list) -> float:
        return sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )

    expected = [
        (
            *key,
            len(tokens),
            sum(t in counts for t in tokens),
            total,
            score_unigrams(tokens),
        )
        for *key, tokens in tokenized
    ]
    assert_same_rows([row[:6] for row in scored], expected)
    by_id = {row.doc_id: row for row in scored}
    assert by_id[-2].score < by_id[-2].base_score < by_id[-1].score < 0
    assert by_id[300].perplexity == pytest.approx(1, abs=0.02)


def test_text_probabilities_sum_to_one(spark):
    # "?" is the out-of-vocabulary word. Texts longer than eight words have negligible probability.
    eval_texts = [
        " ".join(words)
        for length in range(9)
        for words in product("ab?", repeat=length)
    ]
    train_texts = ["a", "b", "", "a b", "a", "b", "b a", "a", "b", "a a"] * 3
    docs = documents(spark, enumerate(eval_texts + train_texts))
    scored = score_documents(
        docs, F.col("doc_id") < len(eval_texts), Sampling(burn_in=0, samples=2)
    )
    assert (
        0.999 < sum(10**row.score for row in scored.filter("held_out").collect()) <= 1
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, "never learned")]], ids=["no rows", "no training"]
)
def test_all_tokens_are_unknown_without_training_data(spark, rows):
    scored = score_documents(documents(spark, rows), F.lit(True), FAST_SAMPLING)
    assert_same_rows(
        map(tuple, scored.collect()), [(1, True, 3, 0, 0, 0.0, 0.0, 1.0)] * len(rows)
    )


def test_query_matches_reference_sql_and_beats_unigrams_on_held_out_texts(
    spark, sample_dir
):
    result = queries.language_model_scores(spark, sample_dir)
    assert_matches_reference_sql(result, "unigram_scores", "documents", sample_dir)
    score, base_score = (
        result.filter("held_out").groupBy().sum("score", "base_score").first()
    )
    assert score > base_score
