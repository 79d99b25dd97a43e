"""Test MinHash similarity estimates and check duplicate groups against brute-force comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest

from cartlens.llm import near_duplicates, queries
from cartlens.llm.minhash import ShingleSets
from cartlens.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm import corpora
from tests.llm.corpora import (
    documents,
    generate_words,
    brute_force_components,
    edge_case_rows,
    smallest_id,
)
from tests.support import assert_same_rows, collect_sorted_rows


def reference_duplicate_groups(
    rows: list[tuple], width: int, threshold_pct: int
) -> tuple[list[set], list[set]]:
    tokenized = [corpora.split_into_words(row[1], lower=True) for row in rows]
    shingle_sets = [
        {tuple(w[i : i + width]) for i in range(max(len(w) - width + 1, 1)) if w}
        for w in tokenized
    ]
    return (
        shingle_sets,
        brute_force_components(
            shingle_sets,
            lambda a, b: a and 100 * len(a & b) >= threshold_pct * len(a | b),
        )[0],
    )


def replace_random_words(rng: random.Random, words: list[str], count: int) -> list[str]:
    replacements = dict(
        zip(rng.sample(range(len(words)), count), generate_words(rng, count))
    )
    return [replacements.get(index, word) for index, word in enumerate(words)]


@pytest.mark.parametrize("size", [4, 40, 4000])
def test_signatures_estimate_jaccard_similarity(size):
    rng = random.Random(size)
    pools = [[str(rng.random()) for _ in range(size)] for _ in range(40)]
    texts = [
        " ".join(part)
        for pool in pools
        for part in (pool[size // 4 :], pool[: -size // 4])
    ]
    signatures = ShingleSets.of(pa.array(texts), width=1).signatures()
    assert signatures.all()
    assert np.mean(signatures[::2] == signatures[1::2]) == pytest.approx(0.5, abs=0.02)


def test_groups_match_brute_force_for_chains_clusters_ties_and_edge_cases(
    spark, as_if_large
):
    rng = random.Random(1)
    chain = [generate_words(rng, 120)]
    while len(chain) < 25:
        chain.append(replace_random_words(rng, chain[-1], rng.randint(2, 4)))
    original, long_doc, boundary_doc = (
        generate_words(rng, size) for size in (150, 30_000, 22)
    )
    cluster = [
        replace_random_words(rng, original, rng.randint(2, 4)) for _ in range(80)
    ]
    others = [
        long_doc,
        long_doc[:28_000],
        long_doc[:20_000],
        boundary_doc,
        boundary_doc[:19],
        ["TWO", "Words"],
        ["äöü"],
        ["ÄÖÜ"],
    ]
    texts = [" ".join(words) for words in chain + cluster + others]
    rows = [
        *zip(rng.sample(range(-50, 500), len(texts)), texts),
        *edge_case_rows(),
        (None, "ONE"),
    ]

    docs = documents(spark, rows, "size", "row", "node", "kept", "content")
    shingle_sets, groups = reference_duplicate_groups(rows, 3, 85)
    group_ids = [smallest_id(rows, group) for group in groups]
    expected = [
        (row[0], len(shingles), group_id, row[0] == group_id)
        for row, shingles, group_id in zip(rows, shingle_sets, group_ids)
    ]
    assert_same_rows(
        collect_sorted_rows(near_duplicate_groups(docs, SimilarityConfig(3, 0.85))),
        expected,
    )


def test_comparisons_are_bounded_for_large_cluster_and_shared_passage(
    spark, monkeypatch
):
    rng = random.Random(2)
    comparison_counts = []
    original_confirm = near_duplicates._confirm

    def confirm_spy(candidate_pairs, *args):
        comparison_counts.append(
            candidate_pairs.select("hub", "node").distinct().count()
        )
        return original_confirm(candidate_pairs, *args)

    monkeypatch.setattr(near_duplicates, "_confirm", confirm_spy)
    original = generate_words(rng, 200)
    passage = generate_words(rng, 70)
    texts = [replace_random_words(rng, original, 1) for _ in range(2000)]
    texts += [passage + generate_words(rng, 20) for _ in range(2000)]
    grouped = near_duplicate_groups(documents(spark, enumerate(map(" ".join, texts))))
    assert sorted(row.doc_id for row in grouped.filter("kept").collect()) == [
        0,
        *range(2000, 4000),
    ]
    assert sum(comparison_counts) < 8 * len(texts)


def test_deduplication_keeps_one_row_per_group(spark):
    words = generate_words(random.Random(3), 100)
    rows = [
        (5, " ".join(words), "a"),
        *[(4, " ".join(words[1:]), s) for s in "aab"],
        *edge_case_rows(),
    ]
    docs = documents(spark, rows, "group", "content", "document")
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        collect_sorted_rows(deduplicated.select("doc_id", "text")),
        {row[:2] for row in rows[1:]},
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    result = queries.text_near_duplicates(spark, sample_dir)
    corpora.assert_matches_reference_sql(
        result, "text_near_duplicates", "documents", sample_dir
    )
