"""Tests for training, scoring and holdout evaluation of the repeat-buyer random forest."""

import logging
import math
import posixpath
import re

import pytest
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import Observation
from pyspark.sql import functions as F

from cartlens.analytics.features import pair_features
from cartlens.functions.sampling import random_fold
from cartlens.jobs import prediction, streams
from cartlens.models import context, evaluation, repeat_buyers, selection
from cartlens.plans import prediction as plans
from cartlens.plans import steps
from cartlens.plans.features import LABELLED_INPUTS, UNLABELLED_INPUTS
from cartlens.schemas import ACTIVITY_FEATURES, FEATURES, PAIR
from cartlens.sources.data_folder import table, table_paths, tables
from cartlens.sources.readers import read_summary
from cartlens.sources.scratch import materialize
from tests.awkward_tables import write_tables
from tests.support import make_df, make_log_df, brute_force_auc, collect_sorted_rows


@pytest.fixture(scope="module")
def awkward_features(spark, awkward_dir):
    return materialize(pair_features(*tables(spark, awkward_dir, *LABELLED_INPUTS)))


@pytest.fixture(scope="module")
def labels(spark, sample_dir):
    return table(spark, sample_dir, "train_pairs").where("label IN (0, 1)").toPandas()


@pytest.fixture(scope="module")
def unlabelled_features(spark, sample_dir):
    return pair_features(*tables(spark, sample_dir, *UNLABELLED_INPUTS)).toPandas()


def test_split_ratio_holds_overall_for_positives_and_for_largest_merchant(
    spark, sample_dir
):
    split_pdf = plans.train_test_split(spark, sample_dir).toPandas()
    assert split_pdf.groupby(list(PAIR), dropna=False).split.nunique().max() == 1
    largest_merchant = split_pdf.merchant_id.mode()[0]
    for subset_pdf in (
        split_pdf,
        split_pdf[split_pdf.label == 1],
        split_pdf[split_pdf.merchant_id == largest_merchant],
    ):
        pairs_pdf = subset_pdf.drop_duplicates(list(PAIR))
        assert abs((pairs_pdf.split == "train").mean() - 0.7) <= 2 / math.sqrt(
            len(pairs_pdf)
        )


def test_holdout_predictions_match_reported_metrics(spark, sample_dir, labels, caplog):
    caplog.set_level(logging.INFO, "cartlens")
    scores_df = plans.repeat_buyer_prediction(spark, sample_dir)
    scores_pdf = scores_df.toPandas()
    holdout_pdf = scores_pdf[scores_pdf.split == "holdout"]
    assert sorted(scores_pdf.row_id) == sorted(labels.row_id)
    assert (
        scores_pdf[scores_pdf.split == "train"][["probability", "prediction"]]
        .isna()
        .all(axis=None)
    )
    assert holdout_pdf.probability.between(0, 1).all()
    assert (holdout_pdf.prediction == (holdout_pdf.probability > 0.5)).all()
    assert brute_force_auc(holdout_pdf.label, holdout_pdf.probability) > 0.7

    def get_logged_metric(name):
        return float(re.search(rf"{name}: (\S+)", caplog.text)[1])

    assert get_logged_metric("ROC curve") == pytest.approx(
        brute_force_auc(holdout_pdf.label, holdout_pdf.probability)
    )
    assert get_logged_metric("accuracy") == pytest.approx(
        (holdout_pdf.prediction == holdout_pdf.label).mean()
    )
    assert sum(map(get_logged_metric, FEATURES)) == pytest.approx(1, abs=0.001)
    summary = read_summary(spark, posixpath.dirname(scores_df.inputFiles()[0]))
    assert (summary["auc"], summary["accuracy"]) == (
        get_logged_metric("ROC curve"),
        get_logged_metric("accuracy"),
    )
    assert summary["importances"] == pytest.approx(
        {f: get_logged_metric(f) for f in FEATURES}, abs=1e-4
    )


def test_forest_has_high_auc_on_training_pairs(spark, sample_dir):
    scores_pdf = steps.score_pairs(spark, sample_dir).toPandas()
    assert (
        len(scores_pdf)
        == scores_pdf.row_id.nunique()
        == table(spark, sample_dir, "train_pairs").count()
    )
    assert (scores_pdf.prediction == (scores_pdf.probability > 0.5)).all()
    assert brute_force_auc(scores_pdf.label, scores_pdf.probability) > 0.8


@pytest.mark.parametrize("plan", [plans.feature_importances, steps.train_forest])
def test_activity_features_have_higher_importance_than_profile_features(
    spark, sample_dir, plan
):
    importances = dict(plan(spark, sample_dir).collect())
    assert tuple(importances) == FEATURES and min(importances.values()) >= 0
    assert sum(importances.values()) == pytest.approx(1)
    assert sum(importances[name] for name in ACTIVITY_FEATURES) > 0.5


@pytest.mark.parametrize(
    "plan", [plans.score_unlabelled_pairs, plans.stream_score_pairs]
)
def test_unlabelled_scores_are_calibrated(
    spark, sample_dir, labels, unlabelled_features, plan
):
    scores_pdf = plan(spark, sample_dir).toPandas()
    assert sorted(scores_pdf.row_id) == sorted(unlabelled_features.row_id)
    assert scores_pdf.probability.between(0, 1).all()
    assert scores_pdf.probability.mean() == pytest.approx(labels.label.mean(), abs=0.03)
    joined_pdf = scores_pdf.merge(unlabelled_features, on="row_id")
    repeat_pdf = joined_pdf[joined_pdf.purchase_times > 1]
    one_time_pdf = joined_pdf[joined_pdf.purchase_times == 1]
    assert repeat_pdf.probability.mean() > one_time_pdf.probability.mean()


def test_saved_model_scores_match_in_batch_and_resumed_stream(
    spark, awkward_dir, awkward_features, tmp_path
):
    features_path, model_path, inbox_path, stream_path, batch_path = (
        str(tmp_path / name) for name in "abcde"
    )
    awkward_features.write.csv(features_path, header=True)
    prediction.train_forest(spark, features_path, model_path)
    pairs_path, *static_paths = table_paths(awkward_dir, *UNLABELLED_INPUTS)
    for split_df in spark.read.parquet(pairs_path).randomSplit([1.0, 1.0], seed=1):
        split_df.write.parquet(inbox_path, mode="append")
        stream_scores_df = streams.stream_score_pairs(
            spark, model_path, inbox_path, *static_paths, stream_path
        )
    batch_scores_df = prediction.score_pairs(
        spark, model_path, pairs_path, *static_paths, batch_path, fill="none"
    )
    assert collect_sorted_rows(stream_scores_df) == collect_sorted_rows(
        batch_scores_df.drop("prediction")
    )
    assert batch_scores_df.count() == spark.read.parquet(pairs_path).count()


def test_forest_defaults_to_200_gini_trees_with_max_depth_five(awkward_features):
    model = repeat_buyers.train_forest(awkward_features)
    assert len(model.trees) == 200 and max(tree.depth for tree in model.trees) == 5
    assert model.getImpurity() == "gini" and model.numFeatures == 10


def test_training_partition_size_is_bounded(spark):
    columns = [f"id AS {name}" for name in ("row_id", *PAIR, *FEATURES)]
    features_df = spark.range(1_000_000).selectExpr(*columns, "int(id % 2) AS label")
    train_df = repeat_buyers.training_examples(features_df)
    partition_sizes = [
        size
        for _, size in collect_sorted_rows(
            train_df.groupBy(F.spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == 1_000_000 and max(partition_sizes) < 105_000
    assert not repeat_buyers.create_forest().getCacheNodeIds()


def test_seeded_training_is_deterministic_across_partitionings(awkward_features):
    def train_and_score(features_df, seed):
        model = repeat_buyers.train_forest(features_df, num_trees=5, seed=seed)
        return collect_sorted_rows(repeat_buyers.score_pairs(model, awkward_features))

    assert train_and_score(awkward_features.repartition(2), 1) == train_and_score(
        awkward_features.repartition(5), 1
    )
    assert train_and_score(awkward_features, 1) != train_and_score(awkward_features, 2)


@pytest.mark.parametrize("learned", ["label = 0", "label = -1"])
def test_single_class_or_empty_training_set_gives_constant_predictions(
    spark, awkward_features, learned
):
    model = repeat_buyers.train_forest(awkward_features.where(learned), num_trees=3)
    scores_df = repeat_buyers.score_pairs(model, awkward_features)
    assert collect_sorted_rows(
        scores_df.select("probability", "prediction").distinct()
    ) == [(0.0, 0)]
    assert {
        row[1]
        for row in collect_sorted_rows(repeat_buyers.feature_importances(spark, model))
    } == {0.0}


@pytest.fixture(scope="module")
def one_pair_dir(spark, tmp_path_factory):
    """Write tables with one labelled pair in the holdout split and one unlabelled pair."""
    pairs_df = repeat_buyers.train_test_split(
        spark.range(20).selectExpr("id user_id", "1L merchant_id")
    )
    holdout_user_id = pairs_df.where("split = 'holdout'").first().user_id
    rows_by_table = {
        "train_pairs": [(1, holdout_user_id, 1, 1)],
        "test_pairs": [(1, holdout_user_id, 2)],
    }
    return write_tables(tmp_path_factory.mktemp("one_pair"), rows_by_table)


@pytest.mark.parametrize(
    ("plan", "rows_from_none", "rows_from_one"),
    [
        (plans.repeat_buyer_prediction, 0, 1),
        (plans.feature_importances, 10, 10),
        (plans.repeat_buyer_gains, 0, 1),
        (plans.score_unlabelled_pairs, 0, 1),
        (plans.stream_score_pairs, 0, 1),
        (plans.top_prospects_per_merchant, 0, 1),
        (plans.compare_classifiers, 5, 5),
        (plans.tune_forest, 6, 6),
        (plans.context_feature_gain, 0, 2),
        (steps.train_forest, 10, 10),
        (steps.score_pairs, 0, 1),
    ],
)
def test_model_plans_handle_empty_training_set(
    spark, empty_dir, one_pair_dir, plan, rows_from_none, rows_from_one
):
    assert len(plan(spark, empty_dir).collect()) == rows_from_none
    assert len(plan(spark, one_pair_dir).collect()) == rows_from_one


def test_scoring_works_in_session_with_observed_metrics(spark, awkward_features):
    session = spark.newSession()
    session.range(3).observe(Observation(), F.count("*")).collect()
    features_df = session.read.parquet(*awkward_features.inputFiles())
    assert repeat_buyers.run_holdout(features_df, num_trees=2).holdout.collect()


def test_gains_decrease_from_top_to_bottom_decile(spark, sample_dir):
    gains_pdf = (
        plans.repeat_buyer_gains(spark, sample_dir).toPandas().sort_values("decile")
    )
    assert list(gains_pdf.decile) == list(range(1, 11))
    assert gains_pdf.n_pairs.max() - gains_pdf.n_pairs.min() <= 1
    assert (
        gains_pdf.mean_probability.is_monotonic_decreasing
        and gains_pdf.captured.iloc[-1] == 1
    )
    assert gains_pdf.repeaters[:3].sum() > 3 * gains_pdf.repeaters[-3:].sum()


def test_deciles_on_small_input_break_ties_by_row_id(spark):
    schema = "row_id long, label int, probability double"
    scores_df = make_df(
        spark, schema, [(3, 1, 0.5), (2, 0, 0.5), (1, 1, 0.25), (4, 0, 0.75)]
    )
    assert collect_sorted_rows(evaluation.decile_gains(scores_df)) == [
        (1, 1, 0, 0.75, 0.0, 0.0),
        (3, 1, 0, 0.5, 0.0, 0.0),
        (6, 1, 1, 0.5, 1.0, 0.5),
        (8, 1, 1, 0.25, 1.0, 1.0),
    ]


def test_top_prospects_are_more_active_than_other_candidates(
    spark, sample_dir, unlabelled_features
):
    prospects_pdf = plans.top_prospects_per_merchant(spark, sample_dir).toPandas()
    candidates_pdf = unlabelled_features.dropna(subset=list(PAIR)).drop_duplicates(
        list(PAIR)
    )
    candidate_counts = candidates_pdf.groupby("merchant_id").size()
    assert set(prospects_pdf.merchant_id) == set(candidate_counts.index)
    for merchant, merchant_pdf in prospects_pdf.groupby("merchant_id"):
        sorted_pdf = merchant_pdf.sort_values(
            ["probability", "user_id"], ascending=[False, True]
        )
        assert list(sorted_pdf.prospect_rank) == list(
            range(1, min(10, candidate_counts[merchant]) + 1)
        )
        assert merchant_pdf.user_id.is_unique and set(merchant_pdf.candidates) == {
            candidate_counts[merchant]
        }
    large_merchants_pdf = candidates_pdf[
        candidates_pdf.merchant_id.map(candidate_counts) > 10
    ].merge(prospects_pdf, how="left")
    mean_activity = (
        large_merchants_pdf.total_logs.fillna(0)
        .groupby(large_merchants_pdf.prospect_rank.notna())
        .mean()
    )
    assert mean_activity[True] > mean_activity[False]


def test_all_classifiers_outperform_constant_baseline(spark, sample_dir, labels):
    metrics_pdf = (
        plans.compare_classifiers(spark, sample_dir).toPandas().set_index("model")
    )
    baseline = metrics_pdf.loc["constant"]
    assert len(metrics_pdf) == 5 and set(metrics_pdf.n_rows) == {len(labels)}
    assert baseline.auc == 0.5 and (metrics_pdf.auc.drop("constant") > 0.6).all()
    assert baseline.accuracy == pytest.approx(
        1 - baseline.holdout_positives / baseline.n_holdout
    )


def test_both_feature_sets_outperform_random_baseline(spark, sample_dir):
    auc_scores = dict(plans.context_feature_gain(spark, sample_dir).collect())
    assert (
        auc_scores.keys() == {"pair", "pair_and_context"}
        and min(auc_scores.values()) > 0.7
    )


def test_context_features_capture_synthetic_merchant_effect(spark):
    pairs_df = spark.range(2000).selectExpr(
        "id AS row_id",
        "id AS user_id",
        "id % 40 AS merchant_id",
        "int(id % 40 < 8) AS label",
    )
    features_df = pairs_df.withColumns(
        {f: F.xxhash64("row_id", F.lit(f)) % 5 * 1.0 for f in FEATURES}
    )
    auc_scores = dict(
        context.context_feature_gain(features_df, make_log_df(spark)).collect()
    )
    assert auc_scores["pair"] < 0.6 and auc_scores["pair_and_context"] > 0.95


def test_merchant_label_rate_is_computed_out_of_fold(spark, awkward_dir):
    pairs_df = table(spark, awkward_dir, "train_pairs").withColumn(
        "own_fold", random_fold(PAIR, 5, 2)
    )
    rows = context.attach_label_rate(
        pairs_df, pairs_df, folds=5, prior_rows=3, seed=1
    ).collect()
    labelled_rows = [row for row in rows if row.label in (0, 1)]
    global_rate = sum(row.label for row in labelled_rows) / len(labelled_rows)
    assert len(rows) == pairs_df.count()
    for row in rows:
        merchant_rows = [
            other
            for other in labelled_rows
            if other.merchant_id == row.merchant_id is not None
        ]
        oof_labels = [
            other.label for other in merchant_rows if other.own_fold != row.own_fold
        ]
        assert row.merchant_label_rate == pytest.approx(
            (sum(oof_labels) + 3 * global_rate) / (len(oof_labels) + 3)
        )


def test_tuning_saves_model_with_best_hyperparameters(
    spark, sample_dir, labels, tmp_path
):
    features_path = str(tmp_path / "features")
    model_path = str(tmp_path / "model")
    pair_features(*tables(spark, sample_dir, *LABELLED_INPUTS)).write.parquet(
        features_path
    )
    results_pdf = prediction.tune_forest(spark, features_path, model_path).toPandas()
    (best,) = results_pdf[results_pdf.best].itertuples()
    saved_model = RandomForestClassificationModel.load(model_path)
    assert len(results_pdf) == 6 and set(results_pdf.n_rows) == {len(labels)}
    assert 0.6 < best.mean_auc == results_pdf.mean_auc.max() < 0.9
    assert (saved_model.getNumTrees, saved_model.getMaxDepth()) == (
        best.num_trees,
        best.max_depth,
    )


def test_single_class_folds_get_chance_auc_and_ties_select_simplest_model(
    awkward_features,
):
    results_df, _ = selection.tune_forest(
        awkward_features.where("label = 0"), (3, 2), (2, 1), folds=2
    )
    assert {row.mean_auc for row in results_df.collect()} == {0.5}
    assert collect_sorted_rows(
        results_df.where("best").select("num_trees", "max_depth")
    ) == [(2, 1)]
