"""Compute multiple exact distinct counts per group in one pre-aggregated shuffle.

Spark plans n distinct counts by expanding every row n + 1 times and shuffling twice. That is safe
for any group but wasteful for small ones, whose values fit in a set. Group sizes are therefore
estimated first: small groups use sets, and large ones are shuffled by value across tasks.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.operators.joins import is_broadcastable
from cartlens.sources.scratch import materialize

# Minimum sampled row count for a group to be treated as large. A group three times the size limit
# is missed with probability below 1e-20, and a miss would only affect performance.
_SAMPLED_ROWS = 50


def count_distinct_by(
    df: DataFrame,
    keys: Sequence[str],
    values: Mapping[str, Column | str],
    extra_aggs: Mapping[str, Column],
    max_set_rows: int = 50_000,
) -> DataFrame:
    """Compute the distinct non-null count of each of ``values``, plus ``extra_aggs``, per group.

    Unless ``df`` is small, its key columns are read one extra time, so pass a table scan.
    """

    def aggregate(
        subset: DataFrame, count_fn: Callable[[Column | str], Column]
    ) -> DataFrame:
        aggs = {name: count_fn(value) for name, value in values.items()} | dict(
            extra_aggs
        )
        return subset.groupBy(*keys).agg(
            *(value.alias(name) for name, value in aggs.items())
        )

    agg_small = partial(aggregate, count_fn=_set_size)
    agg_large = partial(aggregate, count_fn=F.count_distinct)
    return _aggregate_by_group_size(df, keys, agg_small, agg_large, max_set_rows)


def distinct_values_by(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    max_set_rows: int = 50_000,
) -> DataFrame:
    """Return one row per group and distinct non-null value in each of ``columns``.

    Each row populates one of ``columns`` and leaves the others null. Unless ``df`` is small, its
    key columns are read one extra time, so pass a table scan.
    """

    def deduplicate_with_sets(subset: DataFrame) -> DataFrame:
        # Repartition first so that no task holds the values of an entire compressed input split.
        groups = subset.repartition(*keys).groupBy(*keys)
        sets = groups.agg(*(F.collect_set(column).alias(column) for column in columns))
        *starts, end = accumulate(map(F.size, columns), initial=F.lit(0))
        values = (
            F.get(c, F.col("_place") - start).alias(c)
            for c, start in zip(columns, starts)
        )
        positions = F.explode(F.sequence(F.lit(0), end - 1))
        return sets.withColumn("_place", positions).select(*keys, *values)

    def deduplicate_with_grouping(subset: DataFrame) -> DataFrame:
        groups = subset.groupingSets(
            [(*keys, column) for column in columns], *keys, *columns
        )
        return groups.count().select(*keys, *columns)

    values = _aggregate_by_group_size(
        df.select(*keys, *columns),
        keys,
        deduplicate_with_sets,
        deduplicate_with_grouping,
        max_set_rows,
    )
    return values.dropna(how="all", subset=list(columns))


def _aggregate_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    agg_small: Callable[[DataFrame], DataFrame],
    agg_large: Callable[[DataFrame], DataFrame],
    max_set_rows: int,
) -> DataFrame:
    """Route each whole group to one of two equivalent aggregations, and union the results."""
    if is_broadcastable(df):
        return agg_small(df)
    hashed = df.withColumn("_group", F.xxhash64(*keys))
    sample = hashed.select("_group").sample(
        min(1.0, _SAMPLED_ROWS / max_set_rows), seed=0
    )
    large_groups = materialize(
        sample.groupBy("_group").count().filter(F.col("count") >= _SAMPLED_ROWS)
    )
    if large_groups.isEmpty():
        return agg_small(df)
    if not is_broadcastable(large_groups):
        return agg_large(df)
    small_results = agg_small(hashed.join(large_groups, "_group", "left_anti"))
    return small_results.union(
        agg_large(hashed.join(large_groups, "_group", "left_semi"))
    )


def _set_size(value: Column | str) -> Column:
    return F.size(F.collect_set(value)).cast("long")
