"""Plans for training, evaluating and scoring with the repeat-buyer random forest."""

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.analytics.features import (
    FillStrategy,
    attach_action_count,
    fill_missing_features,
    pair_features,
)
from cartlens.analytics.labels import filter_labelled
from cartlens.functions.predicates import is_purchase, all_not_null
from cartlens.jobs import exports, prediction, streams
from cartlens.models import context, evaluation, repeat_buyers, selection
from cartlens.plans.features import LABELLED_INPUTS, UNLABELLED_INPUTS
from cartlens.schemas import PAIR
from cartlens.sources.data_folder import table, table_paths, tables
from cartlens.sources.scratch import materialize, scratch_path


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled pairs deterministically into 70% training and 30% holdout."""
    return repeat_buyers.train_test_split(table(spark, data_dir, "train_pairs"))


def repeat_buyer_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled pairs with model predictions for the 30% holdout set."""
    features_path = scratch_path(spark, "features")
    exports.build_features(
        spark, *table_paths(data_dir, *LABELLED_INPUTS), features_path
    )
    return prediction.repeat_buyer_prediction(spark, features_path)


def repeat_buyer_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout accuracy, AUC and feature importances saved with the model and scores."""
    input_paths = table_paths(data_dir, *LABELLED_INPUTS)
    return prediction.repeat_buyer_model_report(
        spark, *input_paths, scratch_path(spark, "report")
    )


def repeat_buyer_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest on each month's new buyers from July to September, training only on prior data."""
    input_paths = table_paths(data_dir, "user_log", "user_info")
    return prediction.repeat_buyer_backtest(
        spark, *input_paths, scratch_path(spark, "backtest")
    )


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest's feature importances."""
    run = repeat_buyers.run_holdout(_build_features(spark, data_dir, "forward"))
    return repeat_buyers.feature_importances(spark, run.forest)


def repeat_buyer_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gains table of repeat buyers reached per score decile of the holdout set."""
    run = repeat_buyers.run_holdout(_build_features(spark, data_dir, "forward"))
    return evaluation.decile_gains(run.holdout)


def score_unlabelled_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each unlabelled pair's repeat-purchase probability with a saved model."""
    model_path = _save_forest(
        spark, repeat_buyers.train_forest(_build_features(spark, data_dir, "forward"))
    )
    input_paths = table_paths(data_dir, *UNLABELLED_INPUTS)
    return prediction.score_pairs(
        spark, model_path, *input_paths, scratch_path(spark, "scores")
    )


def stream_score_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a stream of unlabelled pairs with a saved model."""
    model_path = _save_forest(
        spark, repeat_buyers.train_forest(_build_features(spark, data_dir, "none"))
    )
    input_paths = table_paths(data_dir, *UNLABELLED_INPUTS)
    return streams.stream_score_pairs(
        spark, model_path, *input_paths, scratch_path(spark, "scores")
    )


def refresh_pair_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unlabelled pairs' stored scores before and after ingesting the delivered files."""
    model_path = _save_forest(
        spark, repeat_buyers.train_forest(_build_features(spark, data_dir, "none"))
    )
    stores_path = scratch_path(spark, "scores")
    prediction.start_pair_scores(
        spark, model_path, *table_paths(data_dir, *UNLABELLED_INPUTS), stores_path
    )
    delivery_paths = table_paths(data_dir, "user_log_lines", "user_info_lines")
    return prediction.refresh_pair_scores(
        spark, model_path, stores_path, *delivery_paths
    )


def top_prospects_per_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merchant's top 10 unlabelled new buyers by repeat-purchase probability."""
    forest = repeat_buyers.train_forest(_build_features(spark, data_dir, "none"))
    pairs, log, profiles = tables(spark, data_dir, *UNLABELLED_INPUTS)
    candidates = pair_features(
        pairs.filter(all_not_null(*PAIR)).select(*PAIR).distinct(), log, profiles
    )
    return repeat_buyers.top_prospects(
        materialize(repeat_buyers.score_pairs(forest, candidates))
    )


def compare_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the random forest, three other classifiers and a constant baseline on one holdout."""
    return selection.compare_classifiers(_build_features(spark, data_dir, "forward"))


def tune_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate six hyperparameter settings, save the best model and return the metrics."""
    results, best_forest = selection.tune_forest(
        _build_features(spark, data_dir, "forward")
    )
    _save_forest(spark, best_forest)
    return results


def context_feature_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether merchant and user loyalty features improve the model."""
    log = table(spark, data_dir, "user_log")
    return context.context_feature_gain(_build_features(spark, data_dir, "none"), log)


def evaluate_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy of a baseline that predicts a repeat buyer at 3 or more purchases."""
    pairs, log = tables(spark, data_dir, "train_pairs", "user_log")
    purchase_counts = attach_action_count(
        filter_labelled(pairs), log.filter(is_purchase()), "purchases"
    )
    return evaluation.accuracy(
        purchase_counts.withColumn("prediction", (F.col("purchases") >= 3).cast("int"))
    )


def evaluate_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC AUC of each individual feature as a baseline for models."""
    features = fill_missing_features(
        pair_features(*tables(spark, data_dir, *LABELLED_INPUTS))
    )
    return evaluation.feature_aucs(features)


def score_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall at each threshold, using a pair's action count as its score."""
    pairs, log = tables(spark, data_dir, "train_pairs", "user_log")
    return evaluation.threshold_curve(
        attach_action_count(filter_labelled(pairs), log, "score"), "score"
    )


def _build_features(
    spark: SparkSession, data_dir: str, fill: FillStrategy
) -> DataFrame:
    return materialize(pair_features(*tables(spark, data_dir, *LABELLED_INPUTS), fill))


def _save_forest(spark: SparkSession, forest: RandomForestClassificationModel) -> str:
    path = scratch_path(spark, "forest")
    forest.save(path)
    return path
