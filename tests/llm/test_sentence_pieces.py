"""Test the distribution, reproducibility and lossless decoding of sampled segmentations."""

import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from cartlens.llm import queries
from cartlens.llm.sentence_pieces import decode, encode_sampled, log_probabilities
from cartlens.llm.vocabulary import resolve_tokenizer_path
from tests.llm.corpora import documents, edge_case_rows, prose
from tests.support import make_df, collect_sorted_rows


def segmentations(text: bytes, ids: dict[bytes, int]) -> list[tuple]:
    prefix_ends = [end for end in range(1, len(text) + 1) if text[:end] in ids]
    paths = [
        (ids[text[:end]], *rest)
        for end in prefix_ends
        for rest in segmentations(text[end:], ids)
    ]
    return paths if text else [()]


def test_segmentations_are_sampled_in_proportion_to_weight(spark, vocabulary):
    num_samples, alpha = 30_000, 0.15
    ids = {
        s: n for n, s in enumerate(vocabulary.spellings) if not vocabulary.is_byte[n]
    }
    paths = segmentations(" then é".encode(), ids)
    weights = np.exp(
        [alpha * log_probabilities(vocabulary)[list(path)].sum() for path in paths]
    )
    docs = spark.range(num_samples).selectExpr("id AS doc_id", "'then é' AS text")
    path_counts = Counter(
        tuple(row.piece_ids)
        for row in encode_sampled(docs, vocabulary, alpha=alpha).collect()
    )
    assert path_counts.keys() <= set(paths) and len(paths) > 20
    for path, expected in zip(paths, num_samples * weights / weights.sum()):
        assert abs(path_counts[path] - expected) < 5 * expected**0.5 + 1


def test_edge_cases_and_long_texts_round_trip(spark, vocabulary):
    rows = [
        *edge_case_rows(),
        (1, prose(random.Random(1), 100_000)),
        (2, "a" * 3000),
        (3, " " * 500),
    ]
    encoded = encode_sampled(documents(spark, rows, "piece_ids", "decoded"), vocabulary)
    results = decode(encoded, vocabulary).collect()
    assert [(row.doc_id, row.decoded) for row in results] == [
        (n, text or "") for n, text in rows
    ]
    processor = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(queries.PIECE_MODEL)
    )
    for row in results:
        assert bool(row.piece_ids) == bool(row.text)
        assert (processor.decode(row.piece_ids) or "") == row.decoded


def test_sampling_depends_only_on_seed_key_and_text(spark, vocabulary):
    text = prose(random.Random(2), 80)
    docs = documents(spark, [(key, text) for key in (1, 1, 2, 3, None)])

    def collect_encoded(df, **options):
        return collect_sorted_rows(
            encode_sampled(df, vocabulary, **options).selectExpr(
                "doc_id", "string(piece_ids)"
            )
        )

    baseline = collect_encoded(docs.coalesce(1))
    assert (
        baseline
        == collect_encoded(docs.repartition(3))
        != collect_encoded(docs.coalesce(1), seed=7)
    )
    assert len({ids for _, ids in baseline}) == 4


def test_long_run_segmentation_is_independent_of_batch(spark, vocabulary):
    rows = [(n, "=" * 2000) for n in range(20)]
    single, batched = (
        encode_sampled(documents(spark, batch).coalesce(1), vocabulary).collect()[0]
        for batch in (rows[:1], rows)
    )
    assert single == batched


def test_decode_skips_control_and_invalid_ids(spark, vocabulary):
    word_id = vocabulary.spellings.index(b" the")
    lead_byte_id = vocabulary.spellings.index(b"\xc3")
    df = make_df(
        spark,
        "piece_ids array<int>",
        [(None,), ([1, -5, word_id, None, 10**6, lead_byte_id],)],
    )
    assert [row.decoded for row in decode(df, vocabulary).collect()] == [None, "the�"]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        decode(encode_sampled(documents(spark, []), vocabulary), vocabulary).collect()
        == []
    )


def test_rejects_vocabulary_without_byte_fallback(spark, vocabulary):
    with pytest.raises(ValueError, match="256 byte pieces"):
        encode_sampled(documents(spark, []), replace(vocabulary, is_byte=[False]))


def test_query_is_lossless_for_every_document(spark, sample_dir):
    lossless = queries.sampled_pieces(spark, sample_dir).filter("lossless")
    assert (
        lossless.count()
        == queries.read_corpus_table(spark, sample_dir, "documents").count()
    )
