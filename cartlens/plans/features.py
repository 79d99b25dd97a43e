"""Features of user-merchant pairs and their relationship to repeat purchases."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from cartlens.analytics import features, labels, quality
from cartlens.jobs import exports
from cartlens.models import context, label_rates, repeat_buyers
from cartlens.sources.data_folder import table, table_paths, tables
from cartlens.sources.scratch import scratch_path

LABELLED_INPUTS = ("train_pairs", "user_log", "user_info")
UNLABELLED_INPUTS = ("test_pairs", "user_log", "user_info")


def user_merchant_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled pair's ten features, forward-filled in file order, as written to CSV."""
    inputs = table_paths(data_dir, *LABELLED_INPUTS)
    return exports.build_features(spark, *inputs, scratch_path(spark, "features"))


def unlabelled_pair_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unlabelled pair's ten features, without imputing missing values."""
    return features.pair_features(*tables(spark, data_dir, *UNLABELLED_INPUTS))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each labelled pair's features into a null-free vector in the model's input order."""
    raw_features = features.pair_features(*tables(spark, data_dir, *LABELLED_INPUTS))
    vectors = repeat_buyers.assemble_features(raw_features)
    return vectors.select(
        "row_id", "label", vector_to_array("features").alias("features")
    )


def pair_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight activity features for every pair in the log."""
    return features.pair_activity(table(spark, data_dir, "user_log"))


def pair_presale_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each labelled new buyer's activity with the merchant before the sale day."""
    return features.pair_presale_activity(
        *tables(spark, data_dir, "train_pairs", "user_log")
    )


def feature_summary_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each feature's distribution for repeat buyers and for one-time buyers."""
    raw_features = features.pair_features(*tables(spark, data_dir, *LABELLED_INPUTS))
    return labels.feature_summary_by_label(features.fill_missing_features(raw_features))


def repeat_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repeat purchase rate of new buyers by age band and gender."""
    return labels.repeat_rate_by_segment(
        *tables(spark, data_dir, "train_pairs", "user_info")
    )


def pair_loyalty_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overall loyalty features for each labelled pair's user and its merchant's buyers."""
    return context.attach_loyalty(*tables(spark, data_dir, "train_pairs", "user_log"))


def merchant_label_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode each pair with its merchant's repeat rate, excluding its own user's labels."""
    return label_rates.merchant_label_rates(
        *tables(spark, data_dir, "train_pairs", "test_pairs")
    )


def forward_fill_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feature's missing values and how many are forward-filled from another row."""
    raw_features = features.pair_features(*tables(spark, data_dir, *LABELLED_INPUTS))
    return quality.forward_fill_audit(raw_features)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution drift between labelled and unlabelled pairs."""
    return quality.feature_drift(
        *tables(spark, data_dir, "train_pairs", *UNLABELLED_INPUTS)
    )
