"""Tests for load and merge idempotency and failure recovery. Malformed lines are synthetic."""

import gzip

import pytest

from cartlens import schemas
from cartlens.analytics.features import pair_actions, pair_activity
from cartlens.ingest.activity_store import PairActivityStore
from cartlens.ingest.log_store import LogStore
from cartlens.ingest.profile_store import ProfileStore
from cartlens.jobs import loading
from cartlens.sources.data_folder import table
from cartlens.sources.readers import read_log, read_summary
from tests.support import (
    make_log_row,
    make_lines_df,
    make_log_df,
    make_profiles_df,
    collect_sorted_rows,
)

HEADER = ",".join(schemas.USER_LOG.names)


def stop(*_arguments):
    raise RuntimeError("stopped")


@pytest.fixture
def inbox(tmp_path):
    inbox_dir = tmp_path / "inbox"
    inbox_dir.mkdir()
    lines = [
        HEADER,
        "1,2,3,4,5,1111,2",
        "1,2,3,4,5,1111,2",
        "",
        "1.0, 2 ,,4,5,512,9\r",
        "1,n/a,3",
    ]
    (inbox_dir / "first.csv").write_text("\n".join(lines))
    return inbox_dir


def test_load_parses_lines_and_quarantines_malformed_records_once(
    spark, inbox, tmp_path
):
    store_path = str(tmp_path / "log")
    for _ in range(2):
        assert collect_sorted_rows(
            loading.load_activity_log(spark, str(inbox), store_path)
        ) == [
            (2, 1, 2, 3, 4, 5, "1111", 2, False),
            (3, 1, 2, 3, 4, 5, "1111", 2, False),
            (5, 1, 2, None, 4, 5, "0512", 9, False),
            (6, 1, None, 3, None, None, None, None, True),
        ]
        quarantine_df = LogStore(spark, store_path).quarantine()
        assert collect_sorted_rows(quarantine_df) == [
            (6, f"file:{inbox}/first.csv", "1,n/a,3")
        ]


def test_same_filename_in_different_directories_is_loaded_once_each(spark, tmp_path):
    store = LogStore(spark, str(tmp_path / "log"))
    for users in [1], [2, 3], []:
        for user in users:
            (tmp_path / f"day-{user}").mkdir()
            (tmp_path / f"day-{user}" / "log.csv").write_text(
                f"{user},2,3,4,5,1111,2\n"
            )
        store.load_new_files(str(tmp_path / "day-*"), files_per_batch=1)
    assert collect_sorted_rows(store.read().select("line_id", "user_id")) == [
        (1, 1),
        (2, 2),
        (3, 3),
    ]
    assert store.latest().number == 3


@pytest.mark.parametrize("other_day", ["1111", "not a day"])
def test_single_day_read_prunes_other_partitions(spark, tmp_path, other_day):
    store = LogStore(spark, str(tmp_path))
    store.start_from(
        make_log_df(spark, make_log_row(day="0512"), make_log_row(day=other_day))
    )
    for file in tmp_path.rglob("part-*"):
        if file.parent.name != "day_key=0512":
            file.write_bytes(b"PAR1 unreadable")
    assert store.read_day("0512").count() == 1
    assert collect_sorted_rows(read_log(spark, str(tmp_path), "0512")) == [
        make_log_row(day="0512")
    ]


def test_files_are_appended_exactly_once_after_failure(
    spark, inbox, tmp_path, monkeypatch
):
    initial_path = str(tmp_path / "start")
    store_path = str(tmp_path / "log")
    make_log_df(spark, make_log_row(day="0512"), make_log_row(day="512")).write.parquet(
        initial_path
    )

    def run_append():
        return collect_sorted_rows(
            loading.append_log_deliveries(spark, str(inbox), store_path, initial_path)
        )

    initial_counts = [("0512", 1, 1, 2), ("1111", 0, 2, 2), ("unknown", 1, 1, 2)]
    assert run_append() == initial_counts
    (inbox / "a_late_one.csv").write_text(f"{HEADER}\n8,2,3,4,5,0512,0\n")
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(LogStore, "write_side", stop)
        run_append()
    assert (
        collect_sorted_rows(LogStore(spark, store_path).day_counts()) == initial_counts
    )
    assert run_append() == run_append() == [("0512", 1, 2, 3), *initial_counts[1:]]


def test_loaded_files_with_special_character_names_are_not_reread(
    spark, inbox, tmp_path
):
    special_chars_path = inbox / "second [50%] a+b, é.csv.gz"
    special_chars_path.write_bytes(gzip.compress(b"8,2,3,4,5,0512,0"))
    store = LogStore(spark, str(tmp_path / "log"))
    store.load_new_files(str(inbox))
    special_chars_path.write_bytes(b"no longer readable")
    store.load_new_files(str(inbox))
    assert collect_sorted_rows(store.loaded_files()) == [
        (f"file:{inbox}/first.csv",),
        (f"file:{special_chars_path}",),
    ]
    assert store.read().count() == 5


def test_unexpected_profile_headers_are_reported(spark, tmp_path, caplog):
    source_path = str(tmp_path / "lines")
    output_dir = tmp_path / "profiles"
    valid_lines = ["user_id,age_range,gender\r", "1,0,2"]
    swapped_lines = ["user_id,gender,age_range", "2,1,x"]
    make_lines_df(spark, good=valid_lines, swapped=swapped_lines).write.parquet(
        source_path
    )
    profiles_df = loading.load_user_profiles(spark, source_path, str(output_dir))
    assert collect_sorted_rows(profiles_df) == [
        (2, 1, None, None, False),
        (4, 2, 1, None, True),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(output_dir))
    ) == collect_sorted_rows(profiles_df)
    report_df = spark.read.parquet(str(output_dir / "_reports" / "unexpected_headers"))
    assert collect_sorted_rows(report_df) == [
        ("swapped", ["user_id", "gender", "age_range"])
    ]
    assert "swapped has the header" in caplog.text


def test_profile_upsert_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    source_path = str(tmp_path / "lines")
    store_path = str(tmp_path / "profiles")
    store = ProfileStore(spark, store_path)
    store.start_from(
        make_profiles_df(
            spark, (1, 3, 0), (1, 5, 2), (2, 0, 2), (3, 4, 1), (None, 1, 1)
        )
    )
    make_lines_df(
        spark, news=["1,6,1", "2,,", "4,2,0", "1,0,1", "x,1,1"]
    ).write.parquet(source_path)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        original_write = ProfileStore.write_changes
        patch.setattr(
            ProfileStore, "write_changes", lambda *args: stop(original_write(*args))
        )
        loading.upsert_user_profiles(spark, source_path, store_path)
    assert collect_sorted_rows(store.values()) == [
        (1, 5, 0),
        (2, None, None),
        (3, 4, 1),
    ]

    merged_rows = collect_sorted_rows(
        loading.upsert_user_profiles(spark, source_path, store_path)
    )
    assert merged_rows == [
        (1, None, 1, "updated"),
        (2, None, None, "unchanged"),
        (3, 4, 1, "unchanged"),
        (4, 2, 0, "inserted"),
    ]
    rerun_rows = collect_sorted_rows(
        loading.upsert_user_profiles(spark, source_path, store_path)
    )
    assert rerun_rows == [(*row[:3], "unchanged") for row in merged_rows]


@pytest.mark.usefixtures("as_if_large")
def test_incremental_merges_match_full_recompute(spark, awkward_dir, tmp_path):
    log_df = table(spark, awkward_dir, "user_log")
    store = PairActivityStore(spark, str(tmp_path))
    store.max_versions = 2
    for batch_index, batch_df in enumerate(log_df.randomSplit([1.0] * 4, seed=1)):
        store.merge(pair_actions(batch_df), f"part-{batch_index}")
    assert collect_sorted_rows(store.values()) == collect_sorted_rows(
        pair_activity(log_df)
    )


def test_activity_merge_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    old_path, new_path, store_path = (
        str(tmp_path / name) for name in ("old", "new", "store")
    )
    make_log_df(
        spark, make_log_row(day="0601", kind=schemas.CLICK), make_log_row(user=2)
    ).write.parquet(old_path)
    make_log_df(
        spark, make_log_row(), make_log_row(item=11), make_log_row(user=3, kind=None)
    ).write.parquet(new_path)
    initial_rows = collect_sorted_rows(
        loading.merge_pair_activity(spark, old_path, store_path, "old").drop("status")
    )
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(PairActivityStore, "write_changes", stop)
        loading.merge_pair_activity(spark, new_path, store_path, "new")
    assert (
        collect_sorted_rows(PairActivityStore(spark, store_path).values())
        == initial_rows
    )
    for _ in range(2):
        assert collect_sorted_rows(
            loading.merge_pair_activity(spark, new_path, store_path, "new")
        ) == [
            (1, 30, 3, 2, 1, 2, 1, 0, 2, 0, "updated"),
            (2, 30, 1, 1, 1, 1, 0, 0, 1, 0, "unchanged"),
            (3, 30, 1, 1, 1, 1, None, None, None, None, "inserted"),
        ]


def test_schema_inference_reports_types_and_preserves_values(spark, tmp_path):
    lines = [
        HEADER,
        f"{2**62 + 1},{2**62 + 1},3,4,,0512,2",
        "1,2.0,3,4,,512,9",
        ",,,,,,",
    ]
    (tmp_path / "log.csv").write_text("\n".join([*lines, "1,2,3,4,,0000,0"]))
    log_df = loading.load_log_inferred(
        spark, str(tmp_path / "log.csv"), str(tmp_path / "report")
    )
    assert log_df.schema == schemas.USER_LOG
    assert collect_sorted_rows(log_df) == [
        (None,) * 7,
        (1, 2, 3, 4, None, "0000", 0),
        (1, 2, 3, 4, None, "0512", 9),
        (2**62 + 1, 2**62 + 1, 3, 4, None, "0512", 2),
    ]
    inferred_types = read_summary(spark, str(tmp_path / "report"))["inferred_types"]
    assert list(inferred_types.values()) == [
        "bigint",
        "double",
        "int",
        "int",
        "string",
        "int",
        "int",
    ]
