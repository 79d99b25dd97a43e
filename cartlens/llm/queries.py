"""Predefined queries that take ``(spark, data_dir)`` and run on a directory of corpus tables.

The directory contains ``documents`` (doc_id, text, source), ``labels`` (doc_id, toxic),
``embeddings`` (vec_id, embedding, label) and ``conversations`` (conv_id, turn, role, text), each
stored as ``NAME.parquet``. Vocabulary files are loaded from ``TOKENIZER_DIR``.
"""

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm import (
    language_model,
    mixing,
    quality,
    sentence_pieces,
    token_counts,
    toxicity,
)
from cartlens.llm.embedding_duplicates import embedding_groups
from cartlens.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from cartlens.llm.vocabulary import read_sentencepiece, resolve_tokenizer_path
from cartlens.llm.words import sanitize_text
from cartlens.sources.data_folder import table_path

PIECE_MODEL = "piece_bpe_32k.model"
SOURCE_WEIGHTS = (5, 2, 1)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with all its columns."""
    return spark.read.parquet(table_path(data_dir, name))


def read_reference_sql(name: str) -> str:
    """Read a brute-force DuckDB reference query from the ``sql`` directory, for use in tests."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text()


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words and greedy WordPiece tokens per document, to budget a training run."""
    automaton = token_counts.read_automaton(resolve_tokenizer_path(PIECE_MODEL))
    counts = token_counts.count_tokens(
        read_corpus_table(spark, data_dir, "documents"), automaton
    )
    return counts.select("doc_id", "n_words", "n_tokens", "n_unknown")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words taken from each document, with source weights cycling through 5, 2, 1."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return mixing.mix_report(docs, mixing.repeating_weights(docs, SOURCE_WEIGHTS))


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a segmentation of each document and flag whether it decodes to the original text."""
    vocabulary = read_sentencepiece(resolve_tokenizer_path(PIECE_MODEL))
    encoded = sentence_pieces.encode_sampled(
        read_corpus_table(spark, data_dir, "documents"), vocabulary
    )
    return sentence_pieces.decode(encoded, vocabulary).select(
        "doc_id",
        "piece_ids",
        F.size("piece_ids").cast("long").alias("n_pieces"),
        (F.col("decoded") == sanitize_text()).alias("lossless"),
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links and group within its label, at cosine similarity >= 0.98."""
    return embedding_groups(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.98
    )


def text_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a near-duplicate group, at 85% overlap of three-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return near_duplicate_groups(docs, SimilarityConfig(words=3, threshold=0.85))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability under a language model trained on 6/7 of the corpus."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return language_model.score_documents(
        read_corpus_table(spark, data_dir, "documents"), held_out
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each document's probability of being high-quality prose, without using labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = quality.score_quality(docs, quality.fit_quality(docs))
    return scored.select("doc_id", "quality", F.col("is_good").alias("kept"))


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected severity (0 to 3) with a model trained on binary labels."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored = toxicity.score_toxicity(
        docs, toxicity.fit_severity(docs, labels, grade="toxic")
    )
    return scored.select("doc_id", "severity", "grade", "toxic_probability", "is_toxic")
