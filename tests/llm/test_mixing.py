"""Test that mixing meets source targets overall and in every window, and handles edge cases."""

import random
from collections import Counter
from itertools import cycle

import pytest

from cartlens.llm.mixing import MixConfig, mix_documents, mix_report, repeating_weights
from tests.llm.corpora import documents, edge_case_rows, split_into_words
from tests.support import assert_same_rows, make_df


def redistribute_targets(sizes: dict, weights: dict) -> dict:
    """Cap targets at three times the source size, redistributing the excess until all fit."""
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(uncapped.values())
        newly_capped = {
            s: 3 * sizes[s]
            for s, weight in uncapped.items()
            if scale * weight > 3 * sizes[s]
        }
        if not newly_capped:
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= newly_capped


def test_report_and_mix_meet_redistributed_targets(spark, as_if_large):
    rng = random.Random(1)
    sources = (
        ["big"] * 300
        + ["Tiny"] * 4
        + ["é"] * 90
        + ["\U0001f600"] * 25
        + ["￿"] * 70
        + [None] * 60
    )
    rows = [(n, "w " * rng.randint(1, 40), source) for n, source in enumerate(sources)]
    rows += [(*row, "odd") for row in edge_case_rows()] + [
        (-1, "", "blank"),
        (-2, "w " * 5000, "big"),
    ]
    docs = documents(
        spark, rows, "size", "target", "row", "content", "document", "_slice"
    )
    weights = repeating_weights(docs, (5, 2, 1))
    report = mix_report(docs, weights).collect()

    doc_sizes = [
        (doc_id, len(split_into_words(text)), source) for doc_id, text, source in rows
    ]
    assert_same_rows([(row.doc_id, row.size, row.source) for row in report], doc_sizes)
    names = sorted(
        {row[2] for row in rows}, key=lambda source: (source is None, source)
    )
    sizes = {
        name: sum(size for _, size, source in doc_sizes if source == name)
        for name in names
    }
    targets = redistribute_targets(sizes, dict(zip(names, cycle((5, 2, 1)))))
    assert targets["Tiny"] == 3 * sizes["Tiny"]
    for name in names:
        source_rows = [row for row in report if row.source == name]
        assert all(
            (r.source_size, r.target) == (sizes[name], pytest.approx(targets[name]))
            for r in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - targets[name]) <= max(
            row.size for row in source_rows
        )
        repeat_counts = {row.taken / row.size for row in source_rows if row.size}
        assert any(
            repeat_counts <= {min_repeats, min_repeats + 1} for min_repeats in range(3)
        )
    assert sum(row.taken for row in report) <= sum(sizes.values())

    mixed = mix_documents(docs.repartition(3), weights)
    assert mixed.columns == docs.columns
    reported_counts = Counter(
        row.doc_id for row in report for _ in range(row.taken and row.taken // row.size)
    )
    assert Counter(row.doc_id for row in mixed.collect()) == reported_counts


def test_mix_respects_budget_and_target_shares_in_every_window(spark):
    docs = documents(spark, [(n, "two words", "abcd"[n % 4]) for n in range(800)])
    weights = make_df(
        spark, "source string, weight double", [("a", 3.0), ("b", 1.0), ("c", 0.0)]
    )
    mixed = mix_documents(docs, weights, MixConfig(budget_share=0.25)).collect()
    assert Counter(row.source for row in mixed) == {"a": 150, "b": 50}
    for start in range(180):
        assert (
            abs(sum(row.source == "a" for row in mixed[start : start + 20]) - 15) <= 1
        )
    ids = [row.doc_id for row in mixed if row.source == "a"]
    assert ids != sorted(ids)


@pytest.mark.parametrize("rows", [[], [(1, None, None)]], ids=["no rows", "no words"])
def test_selects_nothing_from_empty_corpus(spark, rows):
    docs = documents(spark, rows)
    report = mix_report(docs, repeating_weights(docs, (1,)))
    assert list(map(tuple, report.collect())) == [(1, 0, 0, 0.0, 0, None)] * len(rows)
