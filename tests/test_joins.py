"""Skew-safe joins return the same rows as a plain join and spread hot keys across partitions."""

import pytest
from pyspark.sql import functions as F

from cartlens.operators.joins import (
    SaltedRows,
    block_join,
    is_broadcastable,
    lookup_join,
    prefilter,
)
from tests.support import make_df, physical_plan, collect_sorted_rows


@pytest.fixture
def skewed(spark):
    """Build 60,000 rows: a third are exact duplicates with key 7, and a quarter have a null key."""
    key = F.expr("CASE WHEN id % 3 = 0 THEN 7 WHEN id % 8 > 2 THEN id % 500 END")
    return spark.range(60_000, numPartitions=16).select(
        key.alias("key"), F.lit("x").alias("note")
    )


@pytest.fixture
def many_tasks(spark):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


def largest_partition_share(df):
    sizes = [count for _, count in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, skewed, how):
    lookup = make_df(
        spark, "key int, value int", [(7, 1), (7, 2), (8, 3), (None, 4), (9999, 5)]
    )
    salted = lookup_join(skewed, lookup, ["key"], how)
    expected = skewed.join(lookup, "key", how)
    assert "_salt" in physical_plan(salted)
    assert collect_sorted_rows(
        salted.groupBy(expected.columns).count()
    ) == collect_sorted_rows(expected.groupBy(expected.columns).count())


@pytest.mark.usefixtures("as_if_large", "many_tasks")
def test_duplicates_and_null_keys_are_spread_across_partitions(spark, skewed):
    lookup = spark.range(500).selectExpr("id AS key", "id AS value")
    assert largest_partition_share(skewed.join(lookup, "key", "left")) > 0.33
    assert largest_partition_share(lookup_join(skewed, lookup, ["key"], "left")) < 0.2


def test_small_lookup_is_broadcast_without_salting(spark, skewed):
    lookup = spark.range(500).toDF("key")
    plan = physical_plan(lookup_join(skewed, lookup, ["key"]))
    assert "BroadcastHashJoin" in plan and "_salt" not in plan
    assert is_broadcastable(lookup) and not is_broadcastable(spark.range(10**9))


def test_large_lookup_is_prefiltered_by_small_left_side_before_shuffle(spark):
    lookup = spark.range(10**9).selectExpr("xxhash64(id) AS key", "id AS value")
    plan = physical_plan(
        lookup_join(spark.range(5).toDF("key"), lookup, ["key"], "left")
    )
    assert "LeftSemi" in plan[plan.rindex("Exchange hashpartitioning") :]


@pytest.mark.usefixtures("as_if_large")
def test_prefilter_is_skipped_when_bitmap_would_saturate(spark, monkeypatch):
    monkeypatch.setattr("cartlens.operators.joins._BITMAP_WORDS", 4)
    df = spark.range(10_000)
    assert prefilter(df, spark.range(1000), ["id"]) is df


def test_salted_join_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError, match="full"):
        SaltedRows(skewed, ["key"]).join(skewed, "full")


def test_prefilter_by_small_table_is_exact(spark):
    assert collect_sorted_rows(prefilter(spark.range(10), spark.range(2), ["id"])) == [
        (0,),
        (1,),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_prefilter_by_large_table_keeps_all_matches_with_few_false_positives(spark):
    keys_df = spark.range(200_000).selectExpr("int(id) AS id")
    filtered_df = prefilter(spark.range(1_000_000), keys_df, ["id"])
    assert filtered_df.filter("id < 200000").count() == 200_000
    assert filtered_df.count() < 203_000
    assert "SortMergeJoin" not in physical_plan(filtered_df)


@pytest.mark.usefixtures("many_tasks")
def test_block_join_spreads_hot_key_and_emits_each_pair_once(spark):
    left = spark.range(300).selectExpr("id DIV 1000 + 4000 AS size", "id AS a")
    right = spark.range(4000).selectExpr("id DIV 4000 + 4000 AS size", "id AS b")
    pairs = block_join(left, right, ["size"], size="size")
    assert pairs.count() == pairs.distinct().count() == 300 * 4000
    assert largest_partition_share(pairs) < 0.25
