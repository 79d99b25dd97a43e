"""Test slicing, splitting, hashing and packing against plain Python equivalents."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartlens.llm.batches import iter_slices
from cartlens.llm.hashing import hash_strings
from cartlens.llm.identity import content_key
from cartlens.llm.linear import bounded_sample, minimize
from cartlens.llm.parcels import pack, unpack
from cartlens.llm.words import split_words, word_count
from tests.llm.corpora import documents, edge_case_rows, split_into_words
from tests.support import collect_sorted_rows

TEXTS = st.lists(st.text("ab\x00é \t\r\x1c ", max_size=20), min_size=1)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_splits_words_on_ascii_whitespace_only(texts):
    words, word_counts = split_words(pa.array(["cut off", *texts])[1:])
    assert words.to_pylist() == [
        word for text in texts for word in split_into_words(text)
    ]
    assert word_counts.tolist() == [len(split_into_words(text)) for text in texts]


@given(TEXTS)
@settings(deadline=None, database=None)
def test_hash_uses_full_string_and_is_independent_of_batch(texts):
    hashes = hash_strings(pa.array(texts)).tolist()
    assert hashes == [hash_strings(pa.array([text]))[0] for text in texts]
    assert len(set(hashes)) == len(set(texts))


def test_spark_word_count_matches_python(spark):
    for row in (
        documents(spark, edge_case_rows()).withColumn("size", word_count()).collect()
    ):
        assert row.size == len(split_into_words(row.text))


def test_slices_preserve_rows_and_order():
    texts = ["a" * size for size in (10, 5000, 0, 300, 300, 300, 300)]
    parts = list(iter_slices(pa.array(texts), max_bytes=700))
    assert [text for part in parts for text in part.to_pylist()] == texts
    assert all(len(part) == 1 or part.nbytes <= 700 for part in parts)


def test_pack_unpack_round_trip():
    arrays = {
        "counts": np.array([[0, 2**40], [255, 256]]),
        "signed": np.array([-1, 1]),
        "reals": np.array([0.1]),
        "nothing": np.zeros(0, int),
    }
    unpacked = unpack(
        pack(
            words=pa.array(["é", "\x00"]), no_words=pa.array([], pa.string()), **arrays
        )
    )
    assert (unpacked.words.to_pylist(), unpacked.no_words.to_pylist()) == (
        ["é", "\x00"],
        [],
    )
    for name, values in arrays.items():
        np.testing.assert_array_equal(vars(unpacked)[name], values, strict=True)


def test_minimize_converges_on_ill_conditioned_quadratic():
    curvature = np.array([1, 30, 900.0])
    optimum = np.array([3, -2, 0.5])
    solution = minimize(
        lambda x: (curvature @ (x - optimum) ** 2, 2 * curvature * (x - optimum)),
        np.zeros(3),
    )
    np.testing.assert_allclose(solution, optimum, atol=1e-3)


def test_bounded_sample_respects_limit_regardless_of_partitioning(spark):
    df = spark.range(3000).selectExpr("id % 1000 AS key")
    first, second = (
        collect_sorted_rows(bounded_sample(df.repartition(n), ["key"], 50, seed=1))
        for n in (1, 5)
    )
    assert first == second and len(first) == len(set(first)) == 50


@pytest.mark.parametrize("kind", ["timestamp", "timestamp_ntz"])
def test_content_key_preserves_microsecond_precision(spark, kind):
    docs = spark.range(2).selectExpr(
        "'same' AS text", f"cast(timestamp_micros(id) AS {kind}) seen"
    )
    assert len(set(docs.select(content_key(docs)).collect())) == 2
