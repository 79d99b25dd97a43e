"""Counts, shares and top-k rankings. Ties are broken by ascending key for deterministic results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.session import shuffle_partitions


def count_by_key(df: DataFrame, key: str) -> DataFrame:
    """Return ``(key, count)`` for every non-null key."""
    return df.filter(F.col(key).isNotNull()).groupBy(key).count()


def ranking_order(key: str, value: str = "count") -> list[Column]:
    """Return the sort order for a ranking: ``value`` descending, then ``key`` ascending."""
    return [F.desc(value), F.asc(key)]


def top_k(counts: DataFrame, key: str, k: int) -> DataFrame:
    """Return the top ``k`` rows by ``count``, in order. Each task emits only its local top k."""
    return counts.orderBy(*ranking_order(key)).limit(k)


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_col``.

    ``order_by`` must be a total order. A skewed group is never shuffled to one task in full. For k
    up to its window group limit threshold, Spark keeps only each group's first k rows per task
    before the shuffle; above it, a salted pass does the same.
    """
    spark = df.sparkSession
    windows = [Window.partitionBy(*group_cols)]
    if k > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        salt = F.pmod(F.xxhash64(*df.columns), F.lit(shuffle_partitions(spark)))
        windows.insert(0, Window.partitionBy(*group_cols, salt))
    for window in windows:
        df = df.withColumn(rank_col, F.row_number().over(window.orderBy(*order_by)))
        df = df.filter(F.col(rank_col) <= k)
    return df


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add 1-based row numbers to a small result, such as a top 100. Runs in a single task."""
    return df.withColumn(output_col, F.row_number().over(Window.orderBy(*order_by)))


def share_of_total(value: str, by: Sequence[str] = ()) -> Column:
    """Return each row's share of its group total, for small groups such as the eight age bands."""
    return F.try_divide(F.col(value), F.sum(value).over(Window.partitionBy(*by)))


def grand_total(df: DataFrame, value: Column | str) -> Column:
    """Return the sum of ``value`` over a table of any size as a scalar subquery."""
    return df.agg(F.sum(value)).scalar()
