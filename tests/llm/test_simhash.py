"""Test SimHash against a Python reference and Hamming search against brute-force comparison."""

import math
import random
from collections import Counter

import pytest
import xxhash

from cartlens.llm.simhash import HammingSearch, compute_fingerprints
from tests.llm.corpora import documents, edge_case_rows, prose, split_into_words
from tests.support import assert_same_rows, make_df, physical_plan, collect_sorted_rows


def to_signed_int64(bits: int) -> int:
    return bits - 2**64 * (bits >> 63)


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def reference_simhash(text: str | None) -> int:
    votes = [0] * 64
    for word, count in Counter(split_into_words((text or "").lower())).items():
        length = min(len(word), 15)
        term = xxhash.xxh64_intdigest(word.encode(), seed=42) & ~15 | length
        bits = xxhash.xxh64_intdigest(term.to_bytes(8, "little"), seed=42)
        weight = int(16 * length * (1 + math.log(count)))
        votes = [
            vote + (weight if bits >> bit & 1 else -weight)
            for bit, vote in enumerate(votes)
        ]
    return to_signed_int64(sum(2**bit for bit, vote in enumerate(votes) if vote > 0))


def test_fingerprints_match_reference_for_edge_cases_ties_and_long_texts(spark):
    rows = [*edge_case_rows(), (1, "even odds"), (2, prose(random.Random(1), 40_000))]
    fingerprints = compute_fingerprints(
        documents(spark, rows, "fingerprint", "weight", "rows"), ["doc_id", "rows"]
    )
    assert "Python" not in physical_plan(fingerprints)
    assert_same_rows(
        collect_sorted_rows(fingerprints),
        [(n, "clash", reference_simhash(text)) for n, text in rows],
    )


def test_hamming_distance_is_small_for_edits_and_large_for_unrelated_text(spark):
    text, other_text = (prose(random.Random(seed), 600) for seed in (1, 2))
    docs = documents(spark, enumerate([text, text + " one more", other_text]))
    original, edited, unrelated = (
        fingerprint
        for _, fingerprint in collect_sorted_rows(compute_fingerprints(docs))
    )
    assert (
        hamming_distance(original, edited) <= 3
        and hamming_distance(original, unrelated) > 20
    )


def test_fingerprinting_preserves_heavily_duplicated_rows(spark):
    assert (
        compute_fingerprints(
            spark.range(70_000).selectExpr("1 AS doc_id", "'a' AS text")
        ).count()
        == 70_000
    )


@pytest.mark.parametrize(("radius", "key_blocks"), [(3, 3), (5, 1)])
def test_radius_search_matches_brute_force(spark, as_if_large, radius, key_blocks):
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(20)] * 5 + [2**64 - 1] * 150
    flip_masks = (
        sum(2**bit for bit in rng.sample(range(64), rng.randint(0, 4))) for _ in centres
    )
    rows = [
        (n, to_signed_int64(centre ^ mask))
        for n, (centre, mask) in enumerate(zip(centres, flip_masks))
    ]
    rows += [rows[0], (None, -1)]
    df = make_df(spark, "doc_id long, fingerprint long", [*rows, (-1, None)])
    search = HammingSearch(
        df.selectExpr("*", "0 AS mask"), radius, key_blocks, tile_size=16
    )

    distinct = {bits for _, bits in rows}
    expected_pairs = [
        (a, b, hamming_distance(a, b))
        for a in distinct
        for b in distinct
        if a < b and hamming_distance(a, b) <= radius
    ]
    assert_same_rows(collect_sorted_rows(search.pairs()), expected_pairs)
    neighbours = {
        fingerprint: [
            n for n, bits in rows if hamming_distance(fingerprint, bits) <= radius
        ]
        for fingerprint in distinct
    }
    expected = [
        (fingerprint, len(ids) - 1, min(set(ids) - {None}))
        for fingerprint, ids in neighbours.items()
    ]
    assert_same_rows(collect_sorted_rows(search.neighbourhoods()), expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        HammingSearch(compute_fingerprints(documents(spark, [])))
        .neighbourhoods()
        .collect()
        == []
    )
