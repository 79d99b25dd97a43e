"""Tests for computing distinct values per group without buffering an input split in memory."""

from cartlens.analytics.features import pair_actions
from cartlens.ingest.activity_store import PairActivityStore
from cartlens.operators.distinct import distinct_values_by
from tests.support import (
    make_log_row,
    assert_same_rows,
    make_df,
    make_log_df,
    physical_plan,
    collect_sorted_rows,
)


def test_deduplicates_values_in_normal_and_skewed_groups(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "10KB")
    rows = [(1, n % 70, str(n % 3)) for n in range(2000)]
    rows += [
        (2, 5, "a"),
        (2, 5, "b"),
        (2, 6, None),
        (3, None, None),
        (4, None, "a"),
        (None, 1, ""),
    ]
    df = make_df(session, "key long, item long, day string", rows)
    distinct_df = distinct_values_by(df, ["key"], ["item", "day"], max_set_rows=50)
    expected = {(key, item, None) for key, item, _ in rows if item is not None}
    expected |= {(key, None, day) for key, _, day in rows if day is not None}
    assert "Expand" in physical_plan(distinct_df) and "collect_set" in physical_plan(
        distinct_df
    )
    assert_same_rows(collect_sorted_rows(distinct_df), expected)


def test_merge_avoids_map_side_aggregation(spark, tmp_path):
    actions_df = pair_actions(
        make_log_df(spark, make_log_row(item=1), make_log_row(item=2))
    )
    plan = physical_plan(
        PairActivityStore(spark, str(tmp_path))._unseen_values(actions_df)
    )
    after_shuffle, _, before_shuffle = plan.rpartition("Exchange")
    assert "Aggregate" in after_shuffle and "Aggregate" not in before_shuffle
