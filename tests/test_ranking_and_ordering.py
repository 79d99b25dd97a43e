"""Check top-k, running totals and forward fill against Python reference implementations."""

import itertools
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cartlens.operators.ordering import forward_fill, running_totals
from cartlens.operators.ranking import ranking_order, top_k, top_k_per_group
from tests.support import make_df, physical_plan, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_top_k_breaks_ties_by_ascending_numeric_key(spark):
    counts_df = make_df(
        spark, "key long, count long", [(11, 5), (9, 5), (10, 5), (100, 6), (1, 1)]
    )
    top_df = top_k(counts_df, "key", 3)
    assert [tuple(row) for row in top_df.collect()] == [(100, 6), (9, 5), (10, 5)]
    assert "TakeOrderedAndProject" in physical_plan(top_df)


@pytest.mark.parametrize("k", [3, 1500])
def test_top_k_per_group_applies_partial_limit_before_final_ranking(spark, k):
    df = spark.range(6000).selectExpr(
        "least(id % 7, 1) AS g", "id", "id * 37 % 101 AS count"
    )
    top_df = top_k_per_group(df, ["g"], ranking_order("id"), k, "rank")
    sorted_rows = sorted(
        collect_sorted_rows(df), key=lambda row: (row[0], -row[2], row[1])
    )
    expected = [
        (*row, rank)
        for _, group in itertools.groupby(sorted_rows, key=lambda row: row[0])
        for rank, row in zip(range(1, k + 1), group)
    ]
    plan = physical_plan(top_df)
    assert collect_sorted_rows(top_df) == sorted(expected)
    assert f"row_number(), {k}, Partial" in plan or "xxhash64" in plan


def test_running_totals_span_partitions_and_reset_per_group(spark):
    rng = random.Random(1)
    data = [
        (rng.choice([*"aaaab", None]), n, rng.choice([None, 1, 5])) for n in range(900)
    ]
    expected, totals_by_group = [], {}
    for group, key, value in reversed(data):
        row_count, total = totals_by_group.get(group, (0, 0))
        totals_by_group[group] = row_count + 1, total + (value or 0)
        expected.append((key, *totals_by_group[group]))
    total_exprs = {"number": F.lit(1), "total": F.col("value")}
    df = make_df(spark, "g string, key int, value int", data)
    result_df = running_totals(df, [F.desc("key")], total_exprs, by=["g"])
    assert result_df.columns == ["g", "key", "value", "number", "total"]
    assert collect_sorted_rows(result_df.select("key", *total_exprs)) == sorted(
        expected
    )


def test_forward_fill_keeps_leading_nulls(spark):
    df = make_df(spark, "row_id long, v int", enumerate([None, 3, None, None, 5, None]))
    assert [v for _, v in collect_sorted_rows(forward_fill(df, ["v"]))] == [
        None,
        3,
        3,
        3,
        5,
        5,
    ]


def test_forward_fill_propagates_across_all_null_partitions(spark):
    rng = random.Random(2)
    data = [
        (n**5 - 10**9, n if n in (40, 950) else None, rng.choice([n, None]), None, None)
        for n in range(1000)
    ]
    data[3] = (*data[3][:4], 1)
    df = make_df(
        spark, "row_id long, rare int, half int, never int, kept int", data[::-1]
    )
    expected_pdf = pd.DataFrame(data, columns=df.columns).astype(float)
    expected_pdf[["rare", "half"]] = expected_pdf[["rare", "half"]].ffill()
    filled_pdf = pd.DataFrame(
        collect_sorted_rows(forward_fill(df, ["rare", "half", "never"])), dtype=float
    )
    pd.testing.assert_frame_equal(filled_pdf.set_axis(df.columns, axis=1), expected_pdf)
