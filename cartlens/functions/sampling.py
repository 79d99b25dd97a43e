"""Deterministic sampling based on a hash of the seed and each row's key.

Unlike ``rand`` and ``randomSplit``, results are stable across repartitioning, task retries and
added rows, and rows with the same key always get the same value.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42
TRAIN, HOLDOUT = "train", "holdout"


def uniform(keys: Sequence[str], seed: int = SEED) -> Column:
    """Hash the keys to a uniform value in [0, 1). Null is treated as a distinct key value."""
    hash_inputs = [expr for key in keys for expr in (F.col(key).isNull(), F.col(key))]
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed).cast("long"), *hash_inputs), 11
    ) / float(2**53)


def random_split(
    keys: Sequence[str], train_share: float = 0.7, seed: int = SEED
) -> Column:
    """Assign about ``train_share`` of the keys to ``'train'`` and the rest to ``'holdout'``."""
    if not 0 <= train_share <= 1:
        raise ValueError(f"train_share must lie between 0 and 1, not {train_share}")
    return F.when(uniform(keys, seed) < train_share, TRAIN).otherwise(HOLDOUT)


def random_fold(keys: Sequence[str], num_folds: int, seed: int = SEED) -> Column:
    """Assign each key a fold index from 0 to ``num_folds - 1``."""
    return F.floor(uniform(keys, seed) * num_folds).cast("int")
