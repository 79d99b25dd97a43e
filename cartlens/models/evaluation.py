"""Exact binary classification metrics for rows with a ``label`` of 0 or 1.

Curves use distributed running totals over the distinct scores, so scores are never binned.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.analytics.labels import unpivot_features
from cartlens.operators.ordering import running_totals
from cartlens.operators.ranking import ranking_order, grand_total
from cartlens.schemas import FEATURES


def accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the confusion matrix, accuracy and majority-class baseline accuracy."""
    confusion_matrix = predictions.selectExpr(
        "count(*) AS n_rows",
        "count_if(prediction = 1 AND label = 1) AS true_positives",
        "count_if(prediction = 1 AND label = 0) AS false_positives",
        "count_if(prediction = 0 AND label = 0) AS true_negatives",
        "count_if(prediction = 0 AND label = 1) AS false_negatives",
    )
    correct_count = F.col("true_positives") + F.col("true_negatives")
    positive_count = F.col("true_positives") + F.col("false_negatives")
    majority_count = F.greatest(positive_count, F.col("n_rows") - positive_count)
    return confusion_matrix.select(
        "*",
        F.try_divide(correct_count, "n_rows").alias("accuracy"),
        F.try_divide(majority_count, "n_rows").alias("majority_accuracy"),
    )


def area_under_roc(df: DataFrame, score_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Return ``auc`` per group: the probability that a positive row outscores a negative one.

    Ties count as half. The result is null if either class is missing.
    """
    score_counts = running_totals(
        _count_labels_by_score(df, score_col, by),
        [score_col],
        {"negatives_so_far": F.col("negatives")},
        by,
    )
    negatives_below = F.col("negatives_so_far") - F.col("negatives") / 2
    pair_count = F.sum("positives").cast("double") * F.sum("negatives")
    auc = F.try_divide(F.sum(F.col("positives") * negatives_below), pair_count)
    return score_counts.groupBy(*by).agg(auc.alias("auc"))


def feature_aucs(features: DataFrame) -> DataFrame:
    """Return ``(feature, auc)`` with the univariate AUC of each of the ten features."""
    names = features.sparkSession.tvf.explode(F.lit(list(FEATURES))).toDF("feature")
    aucs = area_under_roc(unpivot_features(features), "value", by=["feature"])
    return names.join(aucs, "feature", "left")


def threshold_curve(df: DataFrame, score_col: str) -> DataFrame:
    """Return precision, recall and false-positive rate at or above each distinct score."""
    count_exprs = {
        "true_positives": F.col("positives"),
        "false_positives": F.col("negatives"),
    }
    score_counts = running_totals(
        _count_labels_by_score(df, score_col), [F.desc(score_col)], count_exprs
    )
    tp, fp = map(F.col, count_exprs)
    return score_counts.select(
        F.col(score_col).alias("threshold"),
        tp,
        fp,
        (tp / (tp + fp)).alias("precision"),
        F.try_divide(tp, grand_total(score_counts, "positives")).alias("recall"),
        F.try_divide(fp, grand_total(score_counts, "negatives")).alias(
            "false_positive_rate"
        ),
    )


def decile_gains(scores: DataFrame) -> DataFrame:
    """Return repeat-buyer counts and cumulative gains per decile of descending ``probability``."""
    df = scores.select("row_id", "label", "probability")
    ranked = running_totals(
        df, ranking_order("row_id", "probability"), {"rank": F.lit(1)}
    )
    deciles = (
        ranked.withColumn("all_rows", grand_total(ranked, F.lit(1)))
        .groupBy(F.expr("int(10 * (rank - 1) div all_rows + 1)").alias("decile"))
        .agg(
            F.count("*").alias("n_pairs"),
            F.count_if(F.col("label") == 1).alias("repeaters"),
            # Clamp the mean to [min, max]: floating-point error could make it rise between deciles.
            F.expr(
                "least(greatest(avg(probability), min(probability)), max(probability))"
            ).alias("mean_probability"),
        )
    )
    cumulative = F.sum("repeaters").over(Window.orderBy("decile"))
    return deciles.select(
        "*",
        (F.col("repeaters") / F.col("n_pairs")).alias("repeat_rate"),
        F.try_divide(cumulative, F.sum("repeaters").over(Window.partitionBy())).alias(
            "captured"
        ),
    )


def _count_labels_by_score(
    df: DataFrame, score_col: str, by: Sequence[str] = ()
) -> DataFrame:
    return df.groupBy(*by, score_col).agg(
        F.count_if(F.col("label") == 1).alias("positives"),
        F.count_if(F.col("label") == 0).alias("negatives"),
    )
