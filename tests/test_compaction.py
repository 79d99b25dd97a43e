"""Compaction rewrites a log store's files without changing its rows."""

import math
from pathlib import Path

import pytest

from cartlens.ingest.compaction import compact
from cartlens.ingest.log_store import LogStore
from cartlens.jobs import loading
from cartlens.plans import loading as plans
from cartlens.plans.catalog import equivalent_sql
from cartlens.sources.readers import read_log
from tests.support import (
    make_log_row,
    connect_duckdb,
    make_lines_df,
    make_log_df,
    collect_sorted_rows,
)


def load_delivery(spark, root: Path, name: str, *days: str) -> None:
    """Ingest a file with one purchase per given day, simulating a separate run."""
    lines = make_lines_df(spark, **{name: [f"1,10,20,30,,{day},2" for day in days]})
    LogStore(spark, str(root)).add_lines(lines, name)


def list_partition_files(root: Path) -> set[Path]:
    return set(root.rglob("day_key=*/part-*"))


@pytest.fixture
def root(spark, tmp_path):
    """Create a log store with one file in partition 0512 and two each in 0618 and unknown."""
    initial_df = make_log_df(
        spark,
        make_log_row(day="0512"),
        make_log_row(day="0618"),
        make_log_row(user=None, day=None),
    )
    LogStore(spark, str(tmp_path / "log")).start_from(initial_df)
    load_delivery(spark, tmp_path / "log", "first", "0618", "0618", "11-11")
    return tmp_path / "log"


def test_repeated_compactions_and_loads_preserve_rows(spark, root):
    store = LogStore(spark, str(root))
    rows = collect_sorted_rows(store.read())
    old_files = list_partition_files(root)
    report = loading.compact_log_store(spark, str(root)).drop("bytes_before")
    assert collect_sorted_rows(report) == [
        ("0512", 1, 1),
        ("0618", 2, 1),
        ("unknown", 2, 1),
    ]
    assert collect_sorted_rows(
        store.read()
    ) == rows and old_files < list_partition_files(root)
    assert spark.read.parquet(str(root)).count() == len(rows)

    # Corrupt the replaced files to verify that none is read or belongs to the untouched partition.
    for (directory,) in loading.replaced_log_folders(spark, str(root)).collect():
        for file in Path(directory.removeprefix("file:")).glob("part-*"):
            file.write_bytes(b"PAR1 made unreadable for the test")
    version = store.latest().number
    compact(store)
    assert (
        store.latest().number == version and collect_sorted_rows(store.read()) == rows
    )

    load_delivery(spark, root, "second", "0618", "1111")
    rows = collect_sorted_rows(store.read())
    assert {stats.files_after for stats in compact(store).collect()} == {1}
    assert collect_sorted_rows(store.read()) == rows and len(rows) == 8
    assert (
        collect_sorted_rows(read_log(spark, str(root), "0618"))
        == [make_log_row(day="0618")] * 4
    )
    assert collect_sorted_rows(store.day_contents().filter("day_key = 'unknown'")) == [
        ("unknown", 2, 2, 1, 1)
    ]


def test_compaction_is_atomic_and_preserves_load_history(
    spark, root, tmp_path, monkeypatch
):
    store = LogStore(spark, str(root))
    rows = collect_sorted_rows(store.read())
    old_files = list_partition_files(root)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("cartlens.sources.files.write_note", lambda *_: 1 / 0)
        compact(store)
    assert (
        collect_sorted_rows(store.read()) == rows
        and list_partition_files(root) == old_files
    )
    compact(store)
    make_lines_df(spark, first=["1,10,20,30,,0618,2"]).write.parquet(
        str(tmp_path / "again")
    )
    store.load_new_files(str(tmp_path / "again"))
    assert collect_sorted_rows(store.read()) == rows and store.quarantine().count() == 1


def test_splits_large_partition_near_target_size_and_deletes_old_managed_files(
    spark, tmp_path
):
    store = LogStore(spark, str(tmp_path))
    target_bytes = 100_000
    for batch in range(6):
        lines = spark.range(3000 * batch, 3000 * (batch + 1), 1, 1).selectExpr(
            "id AS line_id",
            f"'file-{batch}' AS file_name",
            "concat(if(id % 3 = 0, 7, abs(xxhash64(id))), ',10,20,30,,1111,2') AS raw_line",
        )
        store.add_lines(lines, f"load-{batch}")
    rows = collect_sorted_rows(store.read())
    (stats,) = compact(store, target_bytes).collect()
    assert (
        1
        < stats.files_after
        == math.ceil(stats.bytes_before / target_bytes)
        < stats.files_before
    )
    sizes = [file.stat().st_size for file in list_partition_files(tmp_path)]
    assert len(sizes) == stats.files_after and max(sizes) < 1.2 * target_bytes
    assert collect_sorted_rows(store.read()) == rows


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_plan_preserves_row_counts_per_partition(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = connect_duckdb(data_dir).sql(equivalent_sql()["append_log_deliveries"])
    report = plans.compact_log_store(spark, data_dir).select(
        "day_key", "n_rows", "files_after"
    )
    assert collect_sorted_rows(report) == sorted(
        expected.select("day_key, total_rows, 1").fetchall()
    )


def test_missing_store_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        loading.compact_log_store(spark, str(tmp_path))
