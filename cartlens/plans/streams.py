"""Streaming plans that process all available input and return the resulting table."""

from pyspark.sql import DataFrame, SparkSession

from cartlens.jobs import streams
from cartlens.sources.data_folder import table_path, table_paths
from cartlens.sources.scratch import scratch_path


def stream_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw log lines as a stream and return the typed log."""
    lines_path = table_path(data_dir, "user_log_lines")
    return streams.stream_log_ingest(spark, lines_path, scratch_path(spark, "log"))


def stream_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming leaderboard of the top 100 sale-day items."""
    log_path = table_path(data_dir, "user_log")
    return streams.stream_top_items(spark, log_path, scratch_path(spark, "board"))


def stream_young_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming leaderboard of the top 100 sale-day merchants among users under 30."""
    input_paths = table_paths(data_dir, "user_log", "user_info")
    return streams.stream_young_merchants(
        spark, *input_paths, scratch_path(spark, "board")
    )


def stream_buyer_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gender and age distribution of distinct buyers from the log stream."""
    input_paths = table_paths(data_dir, "user_log", "user_info")
    return streams.stream_buyer_mix(spark, *input_paths, scratch_path(spark, "mix"))


def stream_daily_merchant_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily actions per merchant, assigning late-arriving rows to their event date."""
    log_path = table_path(data_dir, "user_log")
    return streams.stream_daily_merchant_activity(
        spark, log_path, scratch_path(spark, "days")
    )


def stream_pair_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute activity features for the unlabelled pairs from the log stream."""
    input_paths = table_paths(data_dir, "user_log", "test_pairs")
    return streams.stream_pair_activity(
        spark, *input_paths, scratch_path(spark, "activity")
    )


def stream_open_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items that users added to their cart and have not purchased since."""
    log_path = table_path(data_dir, "user_log")
    return streams.stream_open_carts(spark, log_path, scratch_path(spark, "carts"))
