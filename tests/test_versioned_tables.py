"""Tests that versioned tables commit batches atomically, exactly once and incrementally."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from cartlens.schemas import build_schema
from cartlens.sources import files
from cartlens.sources.readers import read_table
from cartlens.sources.versioned import KeyedTable, VersionedTable
from tests.support import make_df, plan_metric, collect_sorted_rows

SCHEMA = build_schema(key=LongType(), value=StringType())


def test_append_accumulates_rows_and_replace_overwrites_them(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    assert collect_sorted_rows(table.read()) == []
    table.append(make_df(spark, SCHEMA, [(1, "a")]), "first")
    table.append(make_df(spark, SCHEMA, [(1, "a")]), "second")
    snapshot_df = table.read()
    table.replace(make_df(spark, SCHEMA, [(2, "b")]), "third")
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(read_table(spark, table.root, SCHEMA))
        == [(2, "b")]
    )
    assert collect_sorted_rows(snapshot_df) == [(1, "a"), (1, "a")]
    assert table.has("first") and not table.has("fourth")


def test_invalid_and_duplicate_batch_names_are_rejected(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    df = make_df(spark, SCHEMA, [(1, "a")])
    table.append(df, "once")
    with pytest.raises(FileExistsError):
        table.append(df, "once")
    with pytest.raises(ValueError, match="batch name"):
        table.append(df, "../elsewhere")


def test_concurrent_write_conflict_aborts_commit(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    with pytest.raises(FileExistsError, match="Another writer"), table.draft("slow"):
        table.append(make_df(spark, SCHEMA, [(1, "a")]), "fast")
    assert table.latest().number == 1 and table.has("fast") and not table.has("slow")


def test_readers_ignore_orphaned_staging_directory(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    make_df(spark, SCHEMA, [(9, "lost")]).write.parquet(str(tmp_path / "_draft-0123"))
    table.append(make_df(spark, SCHEMA, [(1, "a")]), "next")
    assert collect_sorted_rows(table.read()) == [(1, "a")]
    assert spark.read.parquet(str(tmp_path)).count() == 1


def test_compaction_preserves_upserts_and_deletes(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], max_versions=3)
    batches = [
        {1: "a", 2: "b", 3: "gone", 4: "d"},
        {1: None},
        {2: "gone"},
        {4: "gone", 5: "e"},
        {},
        {2: "back"},
    ]
    expected = {}
    for batch_id, changes in enumerate(batches):
        table.upsert(
            make_df(spark, SCHEMA, changes.items()),
            f"b{batch_id}",
            F.col("value") == "gone",
        )
        expected = {
            key: value for key, value in (expected | changes).items() if value != "gone"
        }
        assert collect_sorted_rows(table.read()) == sorted(expected.items())
    assert collect_sorted_rows(read_table(spark, table.root, SCHEMA)) == sorted(
        expected.items()
    )
    assert list(table.latest().live) == [4, 5, 6]
    assert collect_sorted_rows(table.last_changes()) == [(2, "back")]


def test_file_operations_per_batch_do_not_grow_with_history(
    spark, tmp_path, monkeypatch
):
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    call_counts = []
    original_locate = files.locate

    def locate_spy(session, path):
        assert path != table.root
        call_counts[-1] += 1
        return original_locate(session, path)

    monkeypatch.setattr(files, "locate", locate_spy)
    for batch_id in range(40):
        call_counts.append(0)
        with table.draft(f"b{batch_id}"):
            pass
    assert len(set(call_counts[1:])) == 1
    assert VersionedTable(
        spark, table.root, SCHEMA
    ).latest().batch == "b39" and table.has("b7")


def test_small_batches_avoid_full_side_table_scan_and_rewrite(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    batches = [spark.range(-1_000_000, 0), *(spark.range(n, n + 1) for n in range(6))]
    for batch_id, batch_df in enumerate(batches):
        with table.draft(f"b{batch_id}", is_full=True) as draft:
            assert table.write_side(draft, "seen", batch_df).count() == batch_df.count()
    assert table.latest().sides["seen"] == [[1, 1_000_000], [5, 4], [6, 1], [7, 1]]
    assert table.read_side("seen", batch_df.schema).count() == 1_000_006
    matched_df = table.read_side("seen", batch_df.schema, only=spark.range(-1, 1))
    assert collect_sorted_rows(matched_df) == [(-1,), (0,)]
    assert 0 < plan_metric(matched_df, "Scan parquet", "numOutputRows") < 100_000
