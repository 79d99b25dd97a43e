"""From raw documents to training tokens: filter, deduplicate, mix and encode.

Each stage takes the session, the previous stage's output, and the directory of corpus tables. Its
result is materialized in the shared scratch directory before the next stage reads it, so losing an
executor recomputes at most part of one stage. Stages that run Python lower the session's Arrow
batch size if it is unset, which saves executor memory.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm import mixing, near_duplicates, quality, sentence_pieces, toxicity
from cartlens.llm.batches import use_small_batches
from cartlens.llm.queries import PIECE_MODEL, SOURCE_WEIGHTS, read_corpus_table
from cartlens.llm.vocabulary import read_sentencepiece, resolve_tokenizer_path
from cartlens.session import get_session
from cartlens.sources.files import require_empty_folder
from cartlens.sources.scratch import replace_materialized
from cartlens.sources.writers import write_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on weak labels."""
    use_small_batches(spark)
    return quality.filter_by_quality(docs, quality.fit_quality(docs))


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are more likely to be toxic than clean.

    The model is trained on all labelled texts in the corpus, including those already filtered out.
    """
    use_small_batches(spark)
    corpus, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return toxicity.drop_toxic(
        docs, toxicity.fit_severity(corpus, labels, grade="toxic")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster, at 80% similarity on five-word shingles."""
    use_small_batches(spark)
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the source weights, in training order."""
    return mixing.mix_documents(docs, mixing.repeating_weights(docs, SOURCE_WEIGHTS))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with the token IDs and token count of a sampled segmentation."""
    use_small_batches(spark)
    vocabulary = read_sentencepiece(resolve_tokenizer_path(PIECE_MODEL))
    encoded = sentence_pieces.encode_sampled(docs, vocabulary).drop("text")
    return encoded.withColumn("n_pieces", F.size("piece_ids").cast("long"))


STAGES = [
    ("quality", keep_good_documents),
    ("toxicity", drop_toxic_documents),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = replace_materialized(docs, stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="a new or empty folder for the encoded documents"
    )
    args = parser.parse_args()
    spark = get_session("corpus pipeline")
    require_empty_folder(spark, args.output)
    write_table(run(spark, args.tables), args.output)


if __name__ == "__main__":
    main()
