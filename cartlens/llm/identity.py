"""Document lookup by content hash, since ids may be null or duplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.operators.joins import lookup_join, prefilter
from cartlens.sources.scratch import materialize

# JSON timestamps default to millisecond precision, so rows that differ by less would share a key.
_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def content_key(docs: DataFrame) -> Column:
    """Return a ``content`` column holding a 128-bit digest of the whole row."""
    metadata_json = F.to_json(
        F.struct("*").withField("text", docs["text"].isNull()),
        _TIMESTAMP_FORMAT_OPTIONS,
    )
    hashes = (
        F.xxhash64(F.lit(salt), metadata_json, "text").alias(salt)
        for salt in ("high", "low")
    )
    return F.struct(*hashes).alias("content")


def with_documents(df: DataFrame, docs: DataFrame) -> DataFrame:
    """Join ``df`` to ``docs`` on the ``content`` key, adding each match as a ``document`` struct.

    Most unmatched documents are filtered out at the scan, and duplicates are shuffled once per task.
    """
    df = materialize(df)
    keyed_docs = docs.select(content_key(docs), F.struct("*").alias("document"))
    candidate_docs = prefilter(keyed_docs, df, ["content"]).dropDuplicates(["content"])
    return lookup_join(df, candidate_docs, ["content"])
