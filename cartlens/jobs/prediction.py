"""Jobs that train, evaluate, save and apply the repeat-buyer random forest."""

import logging
import posixpath
from collections.abc import Sequence

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.analytics.features import FillStrategy, pair_features
from cartlens.functions.sampling import SEED
from cartlens.ingest.score_stores import ScoreStores
from cartlens.models import backtest, evaluation, repeat_buyers, selection
from cartlens.schemas import FEATURE_TABLE, LABELLED_PAIRS
from cartlens.sources import files
from cartlens.sources.readers import read_log, read_pairs, read_profiles, read_table
from cartlens.sources.scratch import materialize, scratch_path
from cartlens.sources.writers import write_summary, write_table

logger = logging.getLogger(__name__)


def repeat_buyer_prediction(
    spark: SparkSession, features: str, seed: int = SEED, output: str | None = None
) -> DataFrame:
    """Train on 70% of a feature table and score the rest; report importances, accuracy and AUC.

    The metrics are logged and saved in the output summary. If ``output`` is not set, both the rows
    and the summary are written to the scratch directory.
    """
    output = output or scratch_path(spark, "predictions")
    run = repeat_buyers.run_holdout(_read_features(spark, features), seed=seed)
    predictions_df = write_table(run.all_rows(), output)
    _report_quality(
        run.forest, predictions_df.filter("probability IS NOT NULL"), output
    )
    return predictions_df


def repeat_buyer_model_report(
    spark: SparkSession,
    pairs: str,
    log: str,
    profiles: str,
    output: str,
    seed: int = SEED,
) -> DataFrame:
    """Train a random forest on 70% of the labelled pairs and save it with its holdout metrics.

    Writes the ``model``, ``predictions`` and ``report`` directories under ``output`` and returns
    the single-row report. The summary has the same metrics, with importances keyed by feature name.
    """
    inputs = read_table(spark, pairs, LABELLED_PAIRS), read_log(spark, log)
    profiles_df = read_profiles(spark, profiles)
    files.require_empty_folder(spark, output)
    run = repeat_buyers.run_holdout(
        materialize(pair_features(*inputs, profiles_df, "forward")), seed=seed
    )
    run.forest.save(posixpath.join(output, "model"))
    holdout_df = write_table(
        run.holdout.drop("split"), posixpath.join(output, "predictions")
    )
    metrics = _report_quality(run.forest, holdout_df, output)
    report_df = holdout_df.agg(
        (F.count("*") + run.training.count()).alias("n_rows"),
        F.count("*").alias("n_holdout"),
        F.count_if(F.col("label") == 1).alias("holdout_positives"),
        *(
            F.lit(metrics[name]).cast("double").alias(name)
            for name in ("accuracy", "auc")
        ),
        F.lit(list(metrics["importances"].values())).alias("importances"),
    )
    return write_table(report_df, posixpath.join(output, "report"))


def repeat_buyer_backtest(
    spark: SparkSession,
    log: str,
    profiles: str,
    output: str,
    months: Sequence[int] = backtest.TEST_MONTHS,
    horizon: int = backtest.HORIZON,
    seed: int = SEED,
) -> DataFrame:
    """Score each past month's new buyers with a model trained only on data from before that month.

    The output summary contains the accuracy and AUC of each month that had new buyers.
    """
    inputs = read_log(spark, log), read_profiles(spark, profiles)
    files.require_empty_folder(spark, output)
    scores_df = write_table(backtest.backtest(*inputs, months, horizon, seed), output)
    metrics = [
        row.asDict() for row in sorted(backtest.evaluate_by_month(scores_df).collect())
    ]
    write_summary(spark, output, {"horizon": horizon, "months": metrics})
    logger.info("Quality by month: %s", metrics)
    return scores_df


def train_forest(
    spark: SparkSession, features: str, model: str, seed: int = SEED
) -> DataFrame:
    """Train on all labelled rows of a feature table, save the model and return its importances."""
    _require_new_model_path(spark, model)
    forest = repeat_buyers.train_forest(_read_features(spark, features), seed=seed)
    forest.save(model)
    return repeat_buyers.feature_importances(spark, forest)


def tune_forest(
    spark: SparkSession, features: str, model: str, seed: int = SEED
) -> DataFrame:
    """Cross-validate tree count and depth on a feature table, and save the best model."""
    _require_new_model_path(spark, model)
    results_df, forest = selection.tune_forest(
        _read_features(spark, features), seed=seed
    )
    forest.save(model)
    return results_df


def score_pairs(
    spark: SparkSession,
    model: str,
    pairs: str,
    log: str,
    profiles: str,
    output: str,
    fill: FillStrategy = "forward",
) -> DataFrame:
    """Score a pair table with a saved model. ``fill`` must match the strategy used in training."""
    inputs = (
        read_pairs(spark, pairs),
        read_log(spark, log),
        read_profiles(spark, profiles),
    )
    files.require_empty_folder(spark, output)
    forest = RandomForestClassificationModel.load(model)
    return write_table(
        repeat_buyers.score_pairs(forest, pair_features(*inputs, fill)), output
    )


def start_pair_scores(
    spark: SparkSession, model: str, pairs: str, log: str, profiles: str, stores: str
) -> DataFrame:
    """Score pairs with a saved model and persist the state that `refresh_pair_scores` needs.

    The model must be trained on unfilled features. Rerunning an interrupted job resumes it.
    """
    inputs = (
        read_pairs(spark, pairs),
        read_log(spark, log),
        read_profiles(spark, profiles),
    )
    score_stores = ScoreStores(spark, stores)
    score_stores.start_from(RandomForestClassificationModel.load(model), *inputs)
    return score_stores.read()


def refresh_pair_scores(
    spark: SparkSession,
    model: str,
    stores: str,
    log_deliveries: str | None = None,
    profile_deliveries: str | None = None,
) -> DataFrame:
    """Ingest new log and profile files, and rescore only the pairs whose features changed.

    Already ingested files are skipped, so the job is safe to rerun, even after an interruption.
    """
    score_stores = ScoreStores(spark, stores)
    score_stores.refresh(
        RandomForestClassificationModel.load(model), log_deliveries, profile_deliveries
    )
    return score_stores.read()


def _report_quality(
    forest: RandomForestClassificationModel, holdout_df: DataFrame, output: str
) -> dict:
    """Log the feature importances and holdout metrics, and save them as the output summary."""
    spark = holdout_df.sparkSession
    importances = dict(repeat_buyers.feature_importances(spark, forest).collect())
    accuracy_row = evaluation.accuracy(holdout_df).first()
    auc = evaluation.area_under_roc(holdout_df, "probability").first().auc
    metrics = {**accuracy_row.asDict(), "auc": auc, "importances": importances}
    write_summary(spark, output, metrics)
    for feature, importance in importances.items():
        logger.info("Importance of %s: %.4f", feature, importance)
    logger.info("Holdout accuracy: %s", accuracy_row.accuracy)
    logger.info(
        "Accuracy of always guessing the commoner label: %s",
        accuracy_row.majority_accuracy,
    )
    logger.info("Holdout area under the ROC curve: %s", auc)
    return metrics


def _read_features(spark: SparkSession, source: str) -> DataFrame:
    return materialize(read_table(spark, source, FEATURE_TABLE))


def _require_new_model_path(spark: SparkSession, model: str) -> None:
    if files.exists(spark, model):
        raise FileExistsError(
            f"A model is saved to a new path, but this one exists: {model}"
        )
