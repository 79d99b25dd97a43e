"""Tests for the core report jobs and their output files, using small, hand-checkable inputs."""

import logging

import pytest

from cartlens.analytics import demographics, rankings
from cartlens.jobs import exports, reports
from cartlens.schemas import CART, CLICK, SKIP_USERS
from cartlens.sources.readers import read_summary
from cartlens.sources.writers import write_csv
from tests.support import (
    make_log_row,
    make_df,
    make_log_df,
    physical_plan,
    make_profiles_df,
    collect_sorted_rows,
    read_text_lines,
)


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    """Write log and profile CSVs. User 1 is young, user 2 is older, and user 3 has no profile."""
    input_dir = tmp_path_factory.mktemp("inputs")
    log_df = make_log_df(
        spark,
        *[make_log_row(user=1, item=10)] * 2,
        make_log_row(user=2, item=9),
        make_log_row(user=3, item=9, kind=CART),
        make_log_row(user=1, item=11, seller=None, kind=9),
        *[make_log_row(user=1, item=12, kind=CLICK)] * 5,
        make_log_row(user=4, item=12, day="0511"),
    )
    write_csv(log_df, str(input_dir / "log"))
    write_csv(
        make_profiles_df(spark, (1, 2, 0), (2, 6, 2), (4, 6, 1)),
        str(input_dir / "info"),
    )
    return str(input_dir / "log"), str(input_dir / "info")


def test_top_items_counts_all_actions_except_clicks(spark, inputs, tmp_path):
    reports.top_items(spark, inputs[0], str(tmp_path / "sale"), k=2)
    reports.top_items(spark, inputs[0], str(tmp_path / "may"), day="0511")
    reports.top_items(spark, inputs[0], str(tmp_path / "quiet"), day="0101")
    assert read_text_lines(tmp_path / "sale") == ["(9,2)", "(10,2)"]
    assert read_text_lines(tmp_path / "may") == ["(12,1)"]
    assert read_text_lines(tmp_path / "quiet") == []


def test_top_items_prunes_columns_and_pushes_down_day_filter(spark, sample_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = physical_plan(
        rankings.top_items(session.read.parquet(f"{sample_dir}/user_log.parquet"))
    )
    assert "struct<item_id:bigint,time_stamp:string,action_type:int>" in plan
    assert "EqualTo(time_stamp,1111)" in plan and plan.count("Exchange") == 1


def test_top_items_from_raw_text(spark, tmp_path):
    # The malformed lines are synthetic.
    lines = [
        "x, 5.0 ,,,,1111,2\r",
        "1,5,3,4,5,1111,1,app",
        "1,6,3,4,5,1111",
        "1,1111,3,4,5,512,2",
    ]
    (tmp_path / "log.txt").write_text("\n".join(lines))
    reports.top_items_from_lines(
        spark, str(tmp_path / "log.txt"), str(tmp_path / "out")
    )
    assert read_text_lines(tmp_path / "out") == ["(5,2)"]


@pytest.mark.parametrize(("listed", "count"), [("2\n", 3), ("", 4)])
def test_skip_list_does_not_exclude_users_without_profile(
    spark, inputs, tmp_path, caplog, listed, count
):
    caplog.set_level(logging.INFO, "cartlens")
    (tmp_path / "skip").write_text(listed)
    reports.top_young_merchants(spark, *inputs, str(tmp_path / "young"))
    reports.top_merchants_excluding(
        spark, inputs[0], str(tmp_path / "skip"), str(tmp_path / "out")
    )
    assert read_text_lines(tmp_path / "young") == ["(30,2)"]
    assert read_text_lines(tmp_path / "out") == [f"(30,{count})"]
    assert f"{count + 1} actions passed" in caplog.text
    assert read_summary(spark, str(tmp_path / "out")) == {"matched_actions": count + 1}


def test_null_in_skip_list_is_ignored(spark):
    log_df = make_log_df(
        spark,
        make_log_row(user=None),
        make_log_row(user=1),
        make_log_row(user=2),
        make_log_row(seller=None),
    )
    skip_users_df = make_df(spark, SKIP_USERS, [(None,), (2,), (2,)])
    assert collect_sorted_rows(
        rankings.top_merchants_excluding(log_df, skip_users_df)
    ) == [(30, 2)]


@pytest.mark.parametrize(
    "job", [reports.top_merchants_excluding, exports.exclude_users]
)
def test_missing_skip_list_fails_before_writing(spark, inputs, tmp_path, job):
    with pytest.raises(FileNotFoundError):
        job(spark, inputs[0], str(tmp_path / "absent"), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_purchase_share_covers_one_day_and_buyer_share_counts_distinct_users(
    spark, inputs, tmp_path
):
    purchase_share_df = reports.purchase_share(spark, "gender", *inputs, str(tmp_path))
    assert collect_sorted_rows(purchase_share_df) == [(0, 2, 1.0)]
    assert read_text_lines(tmp_path) == ["(0,1.0)"]
    assert collect_sorted_rows(reports.buyer_share(spark, "gender", *inputs)) == [
        (0, 1, 0.5),
        (1, 1, 0.5),
    ]
    age_share_df = reports.buyer_share(spark, "age_range", *inputs)
    assert [tuple(row) for row in age_share_df.collect()] == [
        (2, 1, 1 / 3),
        (6, 2, 2 / 3),
    ]
    assert (
        spark.sql("SELECT * FROM Tlog a, Tinfo b WHERE a.user_id = b.user_id").count()
        == 10
    )


def test_restarted_report_reuses_completed_outputs(
    spark, inputs, tmp_path, monkeypatch
):
    def simulate_failure(*_args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(demographics, "purchase_share", simulate_failure)
        reports.sale_day_report(spark, *inputs, str(tmp_path))
    assert sorted(subdir.name for subdir in tmp_path.iterdir()) == [
        "items",
        "young_merchants",
    ]

    monkeypatch.setattr(rankings, "top_items", simulate_failure)
    assert collect_sorted_rows(
        reports.sale_day_report(spark, *inputs, str(tmp_path))
    ) == [
        ("age", 1, 2, 2, 2 / 3),
        ("age", 2, 6, 1, 1 / 3),
        ("gender", 1, 0, 2, 1.0),
        ("items", 1, 9, 2, None),
        ("items", 2, 10, 2, None),
        ("items", 3, 11, 1, None),
        ("young_merchants", 1, 30, 2, None),
    ]
    assert read_text_lines(tmp_path / "items") == ["(9,2)", "(10,2)", "(11,1)"]
    assert read_text_lines(tmp_path / "age") == [
        "(2,0.6666666666666666)",
        "(6,0.3333333333333333)",
    ]
    with pytest.raises(FileExistsError, match="day 0511"):
        reports.sale_day_report(spark, *inputs, str(tmp_path), day="0511")


def test_report_validates_all_inputs_before_writing(spark, inputs, tmp_path):
    (tmp_path / "info.csv").write_text("user_id,age_range\n1,2\n")
    with pytest.raises(ValueError, match="gender"):
        reports.sale_day_report(
            spark, inputs[0], str(tmp_path / "info.csv"), str(tmp_path / "out")
        )
    assert not (tmp_path / "out").exists()


def test_ranking_export_balances_files_despite_ties_and_isolates_runs(spark, tmp_path):
    log_path = str(tmp_path / "log")
    output_dir = tmp_path / "ranking"
    tied_rows = [make_log_row(item=item) for item in range(-5, 395)]
    other_rows = (
        make_log_row(item=99),
        make_log_row(item=None),
        make_log_row(kind=CLICK),
        make_log_row(item=7, day="0618"),
    )
    make_log_df(spark, *tied_rows, *other_rows).write.parquet(log_path)
    expected = ["(99,2)", *(f"({item},1)" for item in range(-5, 395) if item != 99)]

    line_nos, file_nos, lines = zip(
        *collect_sorted_rows(
            reports.export_item_ranking(spark, log_path, str(output_dir))
        )
    )
    assert list(lines) == expected and line_nos == tuple(range(1, 401))
    assert list(file_nos) == sorted(file_nos) and set(file_nos) == set(range(1, 9))
    assert max(map(file_nos.count, set(file_nos))) <= 60
    exported_text = "".join(
        file.read_text() for file in sorted(output_dir.glob("export-00000001/part-*"))
    )
    assert exported_text.split() == expected

    second_export_df = reports.export_item_ranking(
        spark, log_path, str(output_dir), "0618"
    )
    assert collect_sorted_rows(second_export_df) == [(1, 1, "(7,1)")]
    assert reports.export_item_ranking(
        spark, log_path, str(output_dir), "0101"
    ).isEmpty()
