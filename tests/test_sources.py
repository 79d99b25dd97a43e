"""Tests for readers, writers and scratch storage. All file contents are synthetic."""

import gzip

import pytest
from pyspark.sql import functions as F

from cartlens import schemas
from cartlens.sources import files, readers, scratch, writers
from cartlens.sources.data_folder import table
from tests.support import make_df, collect_sorted_rows, read_text_lines

LOG_HEADER = ",".join(schemas.USER_LOG.names)


@pytest.mark.parametrize("name", ["user_log", "user_info", "train_pairs"])
def test_csv_and_parquet_round_trip(spark, sample_dir, tmp_path, name):
    df = table(spark, sample_dir, name)
    expected = collect_sorted_rows(df)
    for write in writers.write_csv, writers.write_table:
        output_dir = str(tmp_path / write.__name__)
        assert collect_sorted_rows(write(df, output_dir)) == expected
        assert (
            collect_sorted_rows(readers.read_table(spark, output_dir, df.schema))
            == expected
        )


def test_malformed_csv_values_are_cast_to_null(spark, tmp_path):
    lines = [
        LOG_HEADER,
        "1,2.0,abc,4,,0511,-1",
        LOG_HEADER,
        "1,2",
        *["1,2,3,4,5,1111,2.5"] * 2,
    ]
    (tmp_path / "log.csv").write_text("\r\n".join(lines))
    assert collect_sorted_rows(readers.read_log(spark, str(tmp_path))) == [
        (1, 2, None, None, None, None, None),
        (1, 2, None, 4, None, "0511", -1),
        *[(1, 2, 3, 4, 5, "1111", None)] * 2,
    ]


def test_csv_columns_are_matched_by_name(spark, tmp_path):
    (tmp_path / "info.csv.gz").write_bytes(
        gzip.compress(b"gender,city,user_id,age_range\n1,x,7,3")
    )
    assert collect_sorted_rows(
        readers.read_profiles(spark, str(tmp_path / "*.gz"))
    ) == [(7, 3, 1)]


def test_csv_schema_inference_detects_numeric_types(spark, tmp_path):
    (tmp_path / "a.csv").write_text("a,b,c\n1,2.5,x\n")
    inferred_df = readers.read_csv_inferred(spark, str(tmp_path))
    assert inferred_df.dtypes == [("a", "int"), ("b", "double"), ("c", "string")]


def test_csv_schema_inference_keeps_log_dates_as_strings(spark, tmp_path):
    (tmp_path / "log.csv").write_text(
        f"{LOG_HEADER}\n1,2,3,4,,0512,0\n1,2,3,4,5,1111,2\n"
    )
    log_df = readers.read_csv_inferred(spark, str(tmp_path))
    assert collect_sorted_rows(log_df) == [
        (1, 2, 3, 4, None, "0512", 0),
        (1, 2, 3, 4, 5, "1111", 2),
    ]


def test_catalog_table_is_cast_to_declared_schema(spark):
    spark.sql("SELECT '7' user_id, 3.0D age_range, 'x' gender").createOrReplaceTempView(
        "people"
    )
    assert collect_sorted_rows(readers.read_profiles(spark, "table:people")) == [
        (7, 3, None)
    ]


def test_missing_inputs_and_columns_fail_fast(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        readers.read_log(spark, str(tmp_path / "absent"))
    (tmp_path / "info.csv").write_text("user_id,gender\n1,0\n")
    with pytest.raises(ValueError, match="age_range"):
        readers.read_profiles(spark, str(tmp_path / "info.csv"))


def test_rows_are_numbered_in_file_order_across_files_and_splits(spark, tmp_path):
    for name, user_ids in {
        "a": range(50),
        "b": range(50, 2000),
        "c": range(2000, 2400),
    }.items():
        lines = ["user_id,merchant_id", *(f"{user_id},1" for user_id in user_ids)]
        (tmp_path / f"{name}.csv").write_text("\n".join(lines))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    pairs = collect_sorted_rows(readers.read_pairs(session, str(tmp_path)))
    assert [user_id for _, user_id, _ in pairs] == list(range(2400))
    assert [row_id for row_id, _, _ in pairs] == list(range(1, 2401))
    lines = collect_sorted_rows(readers.read_deliveries(session, str(tmp_path)))
    assert [line[1:] for line in lines] == [
        (f"file:{csv_path}", line)
        for csv_path in sorted(tmp_path.iterdir())
        for line in csv_path.read_text().split()
    ]


def test_read_skip_list_accepts_text_and_empty_files(spark, tmp_path):
    (tmp_path / "list.txt").write_text("user_id\n7\n007\n 7.0\r\n-8\n9,1\n\n10\n")
    (tmp_path / "empty.txt").touch()
    assert collect_sorted_rows(
        readers.read_skip_list(spark, str(tmp_path / "list.txt"))
    ) == [(7,), (10,)]
    assert readers.read_skip_list(spark, str(tmp_path / "empty.txt")).isEmpty()


def test_pairs_text_is_single_sorted_file_with_full_precision(spark, tmp_path):
    shares = [(1, 1 / 30_000), (2, 1 / 3), (10, 0.5)]
    report_df = make_df(spark, "key int, value double", shares).repartition(3)
    writers.write_pairs_text(report_df, "key", "value", [F.desc("key")], str(tmp_path))
    assert read_text_lines(tmp_path) == [
        "(10,0.5)",
        "(2,0.3333333333333333)",
        "(1,3.3333333333333335E-5)",
    ]
    assert (
        collect_sorted_rows(
            readers.read_pairs_text(spark, str(tmp_path), report_df.schema)
        )
        == shares
    )


@pytest.mark.usefixtures("as_if_large")
def test_large_pairs_text_is_sorted_across_part_files(spark, tmp_path):
    report_df = spark.range(1000).selectExpr("id", "-id AS value").repartition(3)
    writers.write_pairs_text(report_df, "id", "value", ["id"], str(tmp_path), n_files=8)
    parts = [file.read_text() for file in sorted(tmp_path.glob("part-*"))]
    assert len(parts) > 1 and "".join(parts).split() == [
        f"({n},{-n})" for n in range(1000)
    ]


@pytest.mark.parametrize("write", [writers.write_csv, writers.write_table])
def test_writers_reject_non_empty_directory(spark, tmp_path, write):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        write(spark.range(3), str(tmp_path))
    assert [file.name for file in tmp_path.iterdir()] == ["notes.txt"]


def test_directory_is_published_atomically(spark, tmp_path):
    with pytest.raises(RuntimeError), files.publishing(
        spark, str(tmp_path), "report"
    ) as staging_dir:
        writers.write_table(spark.range(3), staging_dir)
        raise RuntimeError("stopped")
    assert not list(tmp_path.iterdir())
    with files.publishing(spark, str(tmp_path), "report") as staging_dir:
        writers.write_table(spark.range(3), staging_dir)
        assert not (tmp_path / "report").exists()
    with pytest.raises(FileExistsError), files.publishing(
        spark, str(tmp_path), "report"
    ):
        pass
    assert spark.read.parquet(str(tmp_path / "report")).count() == 3


def test_scratch_tables_are_written_to_shared_directory(spark):
    materialized_df = scratch.materialize(spark.range(5))
    shared_dir = scratch.shared_folder(spark).removeprefix("file:").lstrip("/")
    assert materialized_df.count() == 5
    assert all(shared_dir in file for file in materialized_df.inputFiles())


def test_replace_materialized_deletes_only_scratch_tables(spark, tmp_path):
    source_df = writers.write_table(spark.range(5), str(tmp_path))
    first_df = scratch.replace_materialized(source_df, source_df.filter("id > 0"))
    (scratch_file, *_), second_df = first_df.inputFiles(), scratch.replace_materialized(
        first_df, first_df.filter("id > 1")
    )
    assert (
        source_df.count(),
        second_df.count(),
        files.exists(spark, scratch_file),
    ) == (5, 3, False)
