"""Hash bucketing for data skipping when a small batch looks up keys in a large table.

Rows are clustered and sorted by the hash bucket of one key, so a filter on a few buckets lets
Parquet skip the other row groups and pages. Unlike a directory per bucket, this avoids small files.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.operators.joins import prefilter

BUCKET = "bucket"
_NUM_BUCKETS = 2**14


def bucket_by_key(df: DataFrame, key: str) -> DataFrame:
    """Add the key's ``bucket`` column, then rebalance and sort partitions by it for writing."""
    bucketed_df = df.withColumn(BUCKET, _bucket_id(key))
    return bucketed_df.hint("rebalance", BUCKET).sortWithinPartitions(BUCKET)


def prune_by_bucket(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prune ``df`` to the rows matching ``keys_df``. Some non-matching rows may remain.

    ``df`` must have been written using ``bucket_by_key`` on the first key.
    """
    bucket_ids = [
        row[0] for row in keys_df.select(_bucket_id(keys[0])).distinct().collect()
    ]
    # Above this threshold, the bucket filter would skip almost no Parquet pages.
    if len(bucket_ids) < _NUM_BUCKETS / 8:
        df = df.filter(f"{BUCKET} IN ({', '.join(map(str, bucket_ids)) or 'NULL'})")
    return prefilter(df, keys_df, keys).drop(BUCKET)


def _bucket_id(key: str) -> Column:
    # Cast to string so an ID has the same hash regardless of its integer width.
    return F.pmod(F.hash(F.col(key).cast("string")), F.lit(_NUM_BUCKETS))
