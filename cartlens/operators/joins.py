"""Skew-aware equi-joins that distribute hot keys across tasks.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle.
That does not hold when one side was just aggregated by the join key, the usual case here, so hot
keys are detected and salted explicitly. Salting changes the partitioning, never the join result.
"""

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.session import shuffle_partitions

# Sample fraction for hot key detection, and the minimum number of sampled rows per salt bucket.
SAMPLE_SHARE = 0.01
_MIN_SAMPLED_ROWS = 10

# Salt buckets are hashed to tasks, so several small buckets per task even out collisions.
_SALT_BUCKETS_PER_TASK = 4

# 134 million bits, giving a false positive rate of about one in seven at 20 million keys.
_BITMAP_WORDS = 2**21

_BLOCK_ROWS = 256
_SALT = "_salt"


def is_broadcastable(df: DataFrame) -> bool:
    """Whether Spark's size estimate lies within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimated_bytes(df) <= threshold


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, with a ``lookup`` that has few rows per key.

    If either side is broadcastable, the other is not shuffled. Otherwise the key columns of ``df``
    are read one extra time to detect hot keys, so pass a table scan or a materialized table.
    """
    if is_broadcastable(lookup):
        return df.join(lookup, list(keys), how)
    if is_broadcastable(df):
        # Of the supported join types, only an inner join lets Spark broadcast the left side.
        filtered_lookup = lookup if how == "inner" else prefilter(lookup, df, keys)
        return df.join(filtered_lookup, list(keys), how)
    return SaltedRows(df, keys).join(lookup, how)


def prefilter(df: DataFrame, filter_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop most rows whose key is not in ``filter_df``, without shuffling ``df``.

    Use this before an aggregation whose result is joined with ``filter_df``. If ``filter_df`` is
    too large to broadcast, a fixed-size bitmap of its key hashes (a single-hash Bloom filter) is
    broadcast instead. It has no false negatives, but its false positive rate grows as it fills, and
    it is skipped if it would be saturated.
    """
    if is_broadcastable(filter_df.select(*keys)):
        return df.join(filter_df.select(*keys), list(keys), "left_semi")
    key_hash = _key_hash(df, keys)
    num_bits = 64 * _BITMAP_WORDS
    distinct_key_count = filter_df.selectExpr(f"approx_count_distinct({key_hash})")
    if (
        _estimated_bytes(filter_df) > num_bits
        and distinct_key_count.first()[0] > num_bits
    ):
        return df
    word = F.expr(f"pmod(shiftright({key_hash}, 6), {_BITMAP_WORDS})")
    mask = F.expr(f"shiftleft(1L, int({key_hash} & 63))")
    bitmap = F.broadcast(
        filter_df.groupBy(word.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    is_set = (word == F.col("_word")) & (mask.bitwiseAND(F.col("_bits")) != 0)
    return df.join(bitmap, is_set, "left_semi")


def block_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], size: str
) -> DataFrame:
    """Inner join on keys that have many rows on both sides.

    ``size`` names a key column, or a field of one, holding the key's row count in ``right``. Those
    rows are split into blocks of a few hundred, which are joined independently across tasks.
    """
    num_blocks = F.ceil(F.col(size) / _BLOCK_ROWS)
    replicated = left.withColumn(_SALT, F.explode(F.sequence(F.lit(0), num_blocks - 1)))
    salted = right.withColumn(_SALT, F.pmod(F.xxhash64(*right.columns), num_blocks))
    # The output is far larger than the inputs, so input size must not determine the parallelism.
    num_partitions = shuffle_partitions(left.sparkSession)
    on = [*keys, _SALT]
    joined = replicated.repartition(num_partitions, *on).join(
        salted.repartition(num_partitions, *on).hint("merge"), on
    )
    return joined.drop(_SALT)


class SaltedRows:
    """A reusable join input that salts hot keys into buckets well below the mean partition size."""

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        self._rows = df
        self._keys = list(keys)
        self._pieces = (
            None if is_broadcastable(df) else _estimate_salt_buckets(df, keys)
        )

    def join(self, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join with ``lookup``, replicating its rows for a hot key to each salt bucket."""
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"A {how} join would repeat the lookup's unmatched rows")
        if self._pieces is None:
            return self._rows.join(lookup, self._keys, how)
        # The partition ID separates duplicate rows and, unlike rand(), is stable across retries.
        row_hash = F.xxhash64(F.spark_partition_id(), *self._rows.columns)
        salted = self._rows.withColumn(_SALT, F.pmod(row_hash, self._pieces))
        replicated = lookup.withColumn(
            _SALT, F.explode(F.sequence(F.lit(0), self._pieces - 1))
        )
        return salted.join(replicated, [*self._keys, _SALT], how).drop(_SALT)


def _estimate_salt_buckets(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return the number of salt buckets for each row's key, or None if no key needs salting.

    The estimate is based on a sample. The list of hot keys is short: at most a few per task.
    """
    key_hash = _key_hash(df, keys)
    total_buckets = _SALT_BUCKETS_PER_TASK * shuffle_partitions(df.sparkSession)
    sample = df.selectExpr(f"{key_hash} AS key").sample(SAMPLE_SHARE, seed=0)
    key_counts = dict(
        sample.rollup("key").count().orderBy(F.desc("count")).take(total_buckets + 1)
    )
    bucket_size = max(key_counts.pop(None, 0) / total_buckets, _MIN_SAMPLED_ROWS)

    # Round bucket counts up to powers of two so that only a few set lookups are needed.
    hashes_by_bucket_count = defaultdict(list)
    for key, size in key_counts.items():
        if size > bucket_size:
            hashes_by_bucket_count[
                2 ** math.ceil(math.log2(size / bucket_size))
            ].append(f"{key}L")
    cases = [
        f"WHEN {key_hash} IN ({', '.join(h)}) THEN {n}"
        for n, h in hashes_by_bucket_count.items()
    ]
    return F.expr(f"CASE {' '.join(cases)} ELSE 1L END") if cases else None


def _estimated_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _key_hash(df: DataFrame, keys: Sequence[str]) -> str:
    """Return SQL that hashes the keys, with casts so that narrower key types hash identically."""
    cast_keys = (
        f"try_cast(`{key}` AS {df.schema[key].dataType.simpleString()})" for key in keys
    )
    return f"xxhash64({', '.join(cast_keys)})"
