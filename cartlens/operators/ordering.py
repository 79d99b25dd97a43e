"""Window calculations over a global ordering, without moving the table to a single partition.

Rows are split into range partitions of similar size. Each partition is processed independently,
then adjusted using a one-row summary of the preceding partitions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cartlens.sources.scratch import materialize

_PARTITION_ID = "_slice"


def running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    totals: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a cumulative sum, including the current row, for each entry in ``totals``.

    Sums restart for each ``by`` group, and a group may span any number of partitions. ``order_by``
    must have no ties within a group, and nulls count as zero. Summing ``lit(1)`` produces row
    numbers.
    """
    partitioned = _slice(df, [*by, *order_by])
    sums = {name: F.sum(F.coalesce(value, F.lit(0))) for name, value in totals.items()}
    summaries = partitioned.groupBy(_PARTITION_ID, *by).agg(
        *(sums[name].alias(name) for name in totals)
    )
    carry_aggs = {name: F.sum(name) for name in totals}
    window = _cumulative_window(order_by, by)
    cumulative_sums = {
        name: sums[name].over(window) + F.coalesce(F.col("_carry")[name], F.lit(0))
        for name in totals
    }
    return (
        _with_carry(partitioned, summaries, carry_aggs, by)
        .withColumns(cumulative_sums)
        .drop(_PARTITION_ID, "_carry")
    )


def forward_fill(
    df: DataFrame, columns: Sequence[str], order_by: str = "row_id"
) -> DataFrame:
    """Replace each null with the previous non-null value in its column. Leading nulls remain.

    ``order_by`` names a unique, non-null column. Its values may have gaps of any size.
    """
    partitioned = _slice(df, [order_by])
    summaries = partitioned.groupBy(_PARTITION_ID).agg(
        *(
            F.max_by(c, F.when(F.col(c).isNotNull(), F.col(order_by))).alias(c)
            for c in columns
        )
    )
    last_non_null = {name: F.last(name, ignorenulls=True) for name in columns}
    window = _cumulative_window([order_by], ())
    filled = {
        c: F.coalesce(last_non_null[c].over(window), F.col("_carry")[c])
        for c in columns
    }
    return (
        _with_carry(partitioned, summaries, last_non_null, ())
        .withColumns(filled)
        .drop(_PARTITION_ID, "_carry")
    )


def _slice(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    # Range boundaries are sampled, so materialize to give all readers the same partition IDs.
    return materialize(
        df.repartitionByRange(*order_by).withColumn(
            _PARTITION_ID, F.spark_partition_id()
        )
    )


def _cumulative_window(
    order_by: Sequence[Column | str], by: Sequence[str]
) -> WindowSpec:
    window = Window.partitionBy(_PARTITION_ID, *by).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _with_carry(
    partitioned: DataFrame,
    summaries: DataFrame,
    carry_aggs: Mapping[str, Column],
    by: Sequence[str],
) -> DataFrame:
    """Add a ``_carry`` struct of ``carry_aggs`` computed over the group's preceding partitions."""
    preceding = (
        Window.partitionBy(*by)
        .orderBy(_PARTITION_ID)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    join_key = F.struct(_PARTITION_ID, *by).alias("_place")
    carry = F.struct(
        *(value.over(preceding).alias(name) for name, value in carry_aggs.items())
    )
    carry_df = summaries.select(
        join_key, F.when(F.count("*").over(preceding) > 0, carry).alias("_carry")
    )
    # Only a partition's first group can start earlier, so at most one row per partition is broadcast.
    carry_df = F.broadcast(carry_df.filter(F.col("_carry").isNotNull()))
    return (
        partitioned.select("*", join_key)
        .join(carry_df, "_place", "left")
        .drop("_place")
    )
