"""Repeat-buyer model selection: classifier comparison and random forest hyperparameter tuning."""

import itertools
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.ml import Estimator
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassificationModel,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.functions.sampling import HOLDOUT, SEED, TRAIN, random_fold
from cartlens.models.depths import scores_by_depth
from cartlens.models.evaluation import area_under_roc
from cartlens.models.repeat_buyers import (
    create_forest,
    train_test_split,
    training_examples,
)
from cartlens.models.training import fit_classifier, score
from cartlens.operators.ranking import add_row_numbers
from cartlens.schemas import PAIR
from cartlens.sources.scratch import checkpoint, materialize

_MAX_CONCURRENT_FITS = 4


def compare_classifiers(features: DataFrame, seed: int = SEED) -> DataFrame:
    """Return accuracy and ``auc`` of four classifiers and a constant baseline on one holdout."""
    spark = features.sparkSession
    examples = train_test_split(training_examples(features), seed=seed)
    training, holdout = (
        examples.filter(F.col("split") == split) for split in (TRAIN, HOLDOUT)
    )
    estimators = {
        "logistic_regression": LogisticRegression(maxIter=50, regParam=0.001, tol=1e-4),
        "decision_tree": DecisionTreeClassifier(seed=seed),
        "random_forest": create_forest(seed=seed),
        "boosted_trees": GBTClassifier(maxIter=20, maxDepth=3, seed=seed),
    }

    def score_holdout(name: str) -> DataFrame:
        return _fit_and_score(estimators[name], training, holdout).withColumn(
            "model", F.lit(name)
        )

    base_rate = training.agg(F.zeroifnull(F.avg("label"))).scalar()
    baseline_scores = holdout.select("label", base_rate, F.lit("constant"))
    scores = _parallel_map_union(spark, score_holdout, estimators).union(
        baseline_scores
    )
    is_correct = (F.col("probability") > 0.5) == (F.col("label") == 1)
    accuracies = scores.groupBy("model").agg(
        F.avg(is_correct.cast("int")).alias("accuracy")
    )
    return (
        spark.tvf.explode(F.lit(["constant", *estimators]))
        .select(
            F.col("col").alias("model"),
            examples.agg(F.count("*")).scalar().alias("n_rows"),
            holdout.agg(F.count("*")).scalar().alias("n_holdout"),
            holdout.agg(F.count_if(F.col("label") == 1))
            .scalar()
            .alias("holdout_positives"),
        )
        .join(accuracies, "model", "left")
        .join(area_under_roc(scores, "probability", ["model"]), "model", "left")
    )


def tune_forest(
    features: DataFrame,
    num_trees: Sequence[int] = (50, 200),
    max_depths: Sequence[int] = (3, 5, 8),
    folds: int = 3,
    seed: int = SEED,
) -> tuple[DataFrame, RandomForestClassificationModel]:
    """Run a cross-validated grid search. Return the results and the best model, refit on all rows.

    A fold missing either class gets an AUC of 0.5. Ties are broken by lower depth, then fewer
    trees. Only the deepest forest is fitted per fold and tree count, as it contains the others.
    """
    spark = features.sparkSession
    examples = training_examples(features).withColumn(
        "fold", random_fold(PAIR, folds, seed)
    )
    param_cols = ["num_trees", "max_depth"]
    trials = list(itertools.product(num_trees, max_depths, range(folds)))

    def score_fold(fit_args: tuple[int, int]) -> DataFrame:
        tree_count, fold = fit_args
        is_validation = F.col("fold") == fold
        forest = fit_classifier(
            create_forest(tree_count, max(max_depths), seed),
            examples.filter(~is_validation),
        )
        scores = materialize(
            scores_by_depth(forest, examples.filter(is_validation), max_depths)
        )
        return scores.withColumns({"num_trees": F.lit(tree_count), "fold": F.lit(fold)})

    fit_grid = itertools.product(sorted(num_trees, reverse=True), range(folds))
    scores = _parallel_map_union(spark, score_fold, fit_grid)
    results = (
        spark.tvf.inline(F.array(*(F.struct(*map(F.lit, trial)) for trial in trials)))
        .toDF(*param_cols, "fold")
        .join(
            area_under_roc(scores, "probability", [*param_cols, "fold"]),
            [*param_cols, "fold"],
            "left",
        )
        .fillna(0.5, ["auc"])
        .groupBy(*param_cols)
        .agg(
            F.lit(examples.count()).cast("long").alias("n_rows"),
            F.avg("auc").alias("mean_auc"),
        )
    )
    ranked = add_row_numbers(
        results, [F.desc("mean_auc"), "max_depth", "num_trees"], "best"
    )
    cv_results = checkpoint(ranked.withColumn("best", F.col("best") == 1))
    best = cv_results.filter("best").first()
    return cv_results, fit_classifier(
        create_forest(best.num_trees, best.max_depth, seed), examples
    )


def _fit_and_score(
    estimator: Estimator, training: DataFrame, holdout: DataFrame
) -> DataFrame:
    # Materialize the scores now so that the models are not serialized into downstream tasks.
    scores = score(fit_classifier(estimator, training), holdout)
    return materialize(scores.select("label", "probability"))


def _parallel_map_union(
    spark: SparkSession, work: Callable[..., DataFrame], inputs: Iterable
) -> DataFrame:
    """Run fits concurrently and union the results, as one fit idles the cluster between steps."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_FITS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(work), item) for item in inputs
        ]
        return reduce(DataFrame.union, (future.result() for future in futures))
