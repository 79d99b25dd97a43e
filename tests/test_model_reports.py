"""Tests for the random forest's evaluation report and monthly backtest."""

import pytest
from pyspark.ml.classification import RandomForestClassificationModel

from cartlens.cli import build_parser
from cartlens.jobs import prediction
from cartlens.models.backtest import backtest
from cartlens.plans import prediction as plans
from cartlens.plans.features import LABELLED_INPUTS
from cartlens.schemas import FEATURES, PAIR
from cartlens.sources.data_folder import table, table_paths
from cartlens.sources.readers import read_summary
from tests.support import (
    make_log_row,
    assert_matches_sql,
    make_log_df,
    make_profiles_df,
    brute_force_auc,
    collect_sorted_rows,
)

MONTHLY_NEW_BUYERS_SQL = """
WITH purchases AS (
    SELECT user_id, seller_id, CAST(try_strptime('2023' || time_stamp, '%Y%m%d') AS DATE) AS day
    FROM user_log
    WHERE action_type = 2 AND regexp_full_match(time_stamp, '[0-9]{4}')
), buyers AS (
    SELECT user_id, seller_id AS merchant_id, list_sort(list(DISTINCT day)) AS days
    FROM purchases WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL
)
SELECT user_id, merchant_id, CAST(month(days[1]) AS INT) AS test_month,
       (SELECT count(*) FROM buyers e WHERE e.days[1] + 30 < date_trunc('month', b.days[1]))
           AS n_train,
       if(days[2] - days[1] <= 30, 1, 0) AS label
FROM buyers b WHERE month(days[1]) IN (7, 8, 9)
"""


def test_report_matches_saved_model_and_predictions(spark, sample_dir, tmp_path):
    input_paths = table_paths(sample_dir, *LABELLED_INPUTS)
    (report,) = prediction.repeat_buyer_model_report(
        spark, *input_paths, str(tmp_path)
    ).collect()
    holdout_pdf = spark.read.parquet(str(tmp_path / "predictions")).toPandas()
    model = RandomForestClassificationModel.load(str(tmp_path / "model"))
    assert (
        report.n_rows
        == table(spark, sample_dir, "train_pairs").where("label IN (0, 1)").count()
    )
    assert (report.n_holdout, report.holdout_positives) == (
        len(holdout_pdf),
        holdout_pdf.label.sum(),
    )
    assert report.accuracy == pytest.approx(
        (holdout_pdf.prediction == holdout_pdf.label).mean()
    )
    assert (
        0.7
        < report.auc
        == pytest.approx(brute_force_auc(holdout_pdf.label, holdout_pdf.probability))
    )
    assert report.importances == model.featureImportances.toArray().tolist()
    summary = read_summary(spark, str(tmp_path))
    assert summary["importances"] == dict(zip(FEATURES, report.importances))
    assert set(PAIR) < set(holdout_pdf.columns)


def test_reports_on_empty_tables(spark, empty_dir):
    report_df = plans.repeat_buyer_model_report(spark, empty_dir)
    assert collect_sorted_rows(report_df) == [(0, 0, 0, None, None, [0.0] * 10)]
    assert plans.repeat_buyer_backtest(spark, empty_dir).isEmpty()


def test_backtest_scores_all_new_buyers_and_saves_metrics(spark, sample_dir, tmp_path):
    input_paths = table_paths(sample_dir, "user_log", "user_info")
    scores_df = prediction.repeat_buyer_backtest(spark, *input_paths, str(tmp_path))
    assert_matches_sql(
        scores_df.drop("probability"), MONTHLY_NEW_BUYERS_SQL, sample_dir
    )
    monthly_metrics = read_summary(spark, str(tmp_path))["months"]
    for metrics, (month, month_pdf) in zip(
        monthly_metrics, scores_df.toPandas().groupby("test_month"), strict=True
    ):
        assert (
            metrics["test_month"] == month and month_pdf.probability.between(0, 1).all()
        )
        assert metrics["auc"] == pytest.approx(
            brute_force_auc(month_pdf.label, month_pdf.probability)
        )
        assert metrics["accuracy"] == pytest.approx(
            ((month_pdf.probability > 0.5) == month_pdf.label).mean()
        )


def test_training_excludes_label_windows_overlapping_test_month(spark):
    days_by_user = {
        1: ["0531", "0701"],
        2: ["0601", "0602"],
        3: ["0701", "0731"],
        4: ["0731", "0831"],
    }
    log_df = make_log_df(
        spark,
        *(
            make_log_row(user=user, day=day)
            for user in days_by_user
            for day in days_by_user[user]
        )
    )
    scores_df = backtest(log_df, make_profiles_df(spark), months=[7])
    assert collect_sorted_rows(scores_df) == [
        (3, 30, 7, 1, 1, 0.0),
        (4, 30, 7, 1, 0, 0.0),
    ]


def test_cli_parses_months_as_list():
    argv = ["repeat-buyer-backtest", "log", "profiles", "out", "--months", "8", "9"]
    assert build_parser().parse_args(argv).months == [8, 9]
