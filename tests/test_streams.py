"""Tests that streaming results are independent of batch size, arrival order and restarts."""

import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cartlens import schemas
from cartlens.ingest.log_store import LogStore
from cartlens.jobs import streams
from cartlens.sources.streams import read_stream
from cartlens.streaming.boards import Leaderboard, live_buyer_mix
from cartlens.streaming.scoring import FeatureIndex
from tests.support import (
    make_log_row,
    make_arrow_table,
    make_df,
    make_log_df,
    plan_metric,
    make_profiles_df,
    collect_sorted_rows,
)

# Input tables for each job: the streaming source, followed by any static tables.
INPUTS = {
    "stream_log_ingest": ["user_log_lines"],
    "stream_top_items": ["user_log"],
    "stream_young_merchants": ["user_log", "user_info"],
    "stream_buyer_mix": ["user_log", "user_info"],
    "stream_daily_merchant_activity": ["user_log"],
    "stream_pair_activity": ["user_log", "test_pairs"],
    "stream_open_carts": ["user_log"],
}


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def write_input_batch(input_dir, *log_rows):
    file_name = f"{len(list(input_dir.iterdir()))}.parquet"
    pq.write_table(make_arrow_table(schemas.USER_LOG, log_rows), input_dir / file_name)


def test_item_reenters_leaderboard_with_cumulative_count(spark, inbox, tmp_path):
    for item_id, event_count, expected_row in [
        (1, 2, (1, 2, 1)),
        (2, 3, (2, 3, 1)),
        (1, 2, (1, 4, 1)),
    ]:
        write_input_batch(inbox, *[make_log_row(item=item_id)] * event_count)
        result_df = streams.stream_top_items(
            spark, str(inbox), str(tmp_path / "out"), k=1
        )
        assert collect_sorted_rows(result_df) == [expected_row]


def test_failure_before_leaderboard_update_does_not_double_count(
    spark, inbox, tmp_path, monkeypatch
):
    paths = str(inbox), str(tmp_path / "info"), str(tmp_path / "out")
    make_profiles_df(spark, (1, 2, 0)).write.parquet(paths[1])
    write_input_batch(inbox, make_log_row(), make_log_row())
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.delattr(Leaderboard, "update")
        streams.stream_young_merchants(spark, *paths)
    assert collect_sorted_rows(streams.stream_young_merchants(spark, *paths)) == [
        (30, 2, 1)
    ]


def test_open_carts_use_event_date_not_arrival_order(spark, inbox, tmp_path):
    steps = [
        (make_log_row(day="0610", kind=schemas.CART), [(1, 10, "0610", None)]),
        (make_log_row(day="0620"), []),
        (make_log_row(day="0620", kind=schemas.CART), []),
        (make_log_row(day="0621", kind=schemas.CART), [(1, 10, "0621", "0620")]),
    ]
    for event, expected_open_carts in steps:
        write_input_batch(inbox, event)
        result_df = streams.stream_open_carts(spark, str(inbox), str(tmp_path / "out"))
        assert collect_sorted_rows(result_df) == expected_open_carts


def test_text_files_are_ingested_regardless_of_modification_time(
    spark, inbox, tmp_path
):
    store = LogStore(spark, str(tmp_path / "log"))
    (inbox / "new.csv").write_text("1,2,3,4,5,1111,2\n")
    streams.stream_log_ingest(spark, str(inbox), store.root, "text")
    # The truncated line is synthetic test data.
    (inbox / "old.csv").write_text("1,2,3,4,5,512,0\n1,2\n")
    os.utime(inbox / "old.csv", (10**9, 10**9))
    streams.stream_log_ingest(spark, str(inbox), store.root, "text")
    store.load_new_files(str(inbox))
    assert collect_sorted_rows(store.read().select("day_key")) == [
        ("0512",),
        ("1111",),
        ("unknown",),
    ]
    assert collect_sorted_rows(store.quarantine()) == [
        (3, f"file:{inbox}/old.csv", "1,2")
    ]
    (inbox / "last.csv").write_text("1,2,3,4,5,1111,2\n")
    store.load_new_files(str(inbox))
    assert collect_sorted_rows(store.read().select("line_id")) == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]


def test_running_stream_commits_after_every_micro_batch(spark, inbox, tmp_path):
    write_input_batch(inbox, make_log_row(user=1))
    write_input_batch(inbox, make_log_row(user=1), make_log_row(user=2))
    log_df = read_stream(spark, str(inbox), schemas.USER_LOG, files_per_batch=1)
    profiles_df = make_profiles_df(spark, (1, 0, 0), (2, 0, 1), (3, 0, 1), (4, 0, 1))
    stream = live_buyer_mix(log_df, profiles_df, str(tmp_path / "out"))
    query = stream.start(interval="50 milliseconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert stream.table.latest().number == 2
    assert collect_sorted_rows(stream.table.read()) == [
        ("gender", 0, 1, 0.5),
        ("gender", 1, 1, 0.5),
    ]


def test_buyer_state_persists_without_valid_profiles(spark, inbox, tmp_path):
    for _ in range(2):
        write_input_batch(inbox, make_log_row())
        log_df = read_stream(spark, str(inbox), schemas.USER_LOG)
        assert (
            live_buyer_mix(log_df, make_profiles_df(spark), str(tmp_path / "out"))
            .run()
            .isEmpty()
        )


def test_log_store_can_be_used_as_streaming_source(spark, tmp_path):
    store = LogStore(spark, str(tmp_path / "log"))
    store.start_from(make_log_df(spark, make_log_row(), make_log_row(day="0601")))
    leaderboard_df = streams.stream_top_items(spark, store.root, str(tmp_path / "out"))
    assert collect_sorted_rows(leaderboard_df) == [(10, 1, 1)]


def test_resume_fails_when_checkpoint_is_missing(spark, inbox, tmp_path):
    leaderboard = Leaderboard(spark, str(tmp_path / "out"), "item_id", "item_rank", k=1)
    leaderboard.replace(leaderboard.read(), "stream-0")
    with pytest.raises(FileNotFoundError, match="checkpoint"):
        streams.stream_top_items(spark, str(inbox), str(tmp_path / "out"))


def test_small_batch_lookup_shuffles_only_matching_features(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    users_df = session.range(100_000).withColumnRenamed("id", "user_id")
    log_df = users_df.join(make_log_df(session, make_log_row()).drop("user_id"))
    index = FeatureIndex(
        log_df, users_df.selectExpr("user_id", "3 AS age_range", "1 AS gender")
    )
    features_df = index.look_up(
        make_df(session, schemas.PAIRS, [(n, n, 30) for n in range(5)])
    )
    assert [(row.age_range, row.total_logs) for row in features_df.collect()] == [
        (3, 1)
    ] * 5
    assert plan_metric(features_df, "Exchange", "shuffleRecordsWritten") <= 4 * 5
