"""Distinct counts match across all strategies, and skewed groups avoid collect_set."""

import pytest
from pyspark.sql import functions as F

from cartlens.operators.distinct import count_distinct_by
from tests.support import physical_plan, collect_sorted_rows


@pytest.mark.parametrize(
    ("broadcast_limit", "max_set_rows", "with_sets", "by_value"),
    [
        ("10MB", 1000, True, False),
        ("10KB", 10**6, True, False),
        ("10KB", 1000, True, True),
        ("-1", 1000, False, True),
    ],
    ids=["small input", "no huge group", "some huge groups", "too many to broadcast"],
)
def test_all_strategies_match_count_distinct(
    spark, broadcast_limit, max_set_rows, with_sets, by_value
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    df = session.range(30_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 900 END AS key",
        "nullif(id % 11, 0) AS few",
        "IF(id % 900 = 1, NULL, string(id DIV 5)) AS many",
    )
    distinct_cols = {"a": "few", "b": "many"}
    extra_aggs = {"n": F.count("*")}
    actual = count_distinct_by(df, ["key"], distinct_cols, extra_aggs, max_set_rows)
    expected = df.groupBy("key").agg(
        F.count_distinct("few"), F.count_distinct("many"), F.count("*")
    )
    plan = physical_plan(actual)
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected)
    assert ("collect_set" in plan, "Expand" in plan) == (with_sets, by_value)
