"""Exploratory analysis of the repeat-buyer label. Only labels 0 and 1 are used."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.analytics.features import attach_profiles
from cartlens.functions.profiles import UNKNOWN_CODES
from cartlens.schemas import FEATURES


def filter_labelled(df: DataFrame) -> DataFrame:
    """Return the rows whose label is 0 or 1."""
    return df.filter(F.col("label").isin(0, 1))


def unpivot_features(features: DataFrame) -> DataFrame:
    """Unpivot labelled rows to long format: ``(label, feature, value)``."""
    return filter_labelled(features).unpivot(
        "label", list(FEATURES), "feature", "value"
    )


def feature_summary_by_label(features: DataFrame) -> DataFrame:
    """Compute each feature's mean, sample standard deviation, exact median and maximum by label.

    The exact median keeps a counter per distinct value. Memory use stays low because the features
    are codes and counts, and n log rows can produce only about sqrt(2n) different counts.
    """
    return (
        unpivot_features(features)
        .groupBy("feature", "label")
        .agg(
            F.count("*").alias("n_rows"),
            F.avg("value").alias("mean_value"),
            F.stddev_samp("value").alias("stddev_value"),
            F.median("value").alias("median_value"),
            F.max("value").alias("max_value"),
        )
    )


def repeat_rate_by_segment(pairs: DataFrame, info: DataFrame) -> DataFrame:
    """Compute the repeat-buyer rate by age band and gender, with ``lift`` over the overall rate."""
    labelled = filter_labelled(pairs).select("user_id", "label")
    overall_rate = labelled.agg(F.avg("label")).scalar()
    return (
        attach_profiles(labelled, info)
        .fillna(UNKNOWN_CODES)
        .groupBy("age_range", "gender")
        .agg(F.count("*").alias("n_pairs"), F.sum("label").alias("repeaters"))
        .withColumn("repeat_rate", F.col("repeaters") / F.col("n_pairs"))
        .withColumn("lift", F.try_divide("repeat_rate", overall_rate))
    )
