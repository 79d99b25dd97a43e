"""Low-cost approximate aggregations using sketches."""

from pyspark.sql import DataFrame, SparkSession

from cartlens.analytics import sketches
from cartlens.jobs import exports
from cartlens.sources.data_folder import table, table_path
from cartlens.sources.scratch import scratch_path


def approx_merchant_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each merchant's distinct visitor and buyer counts."""
    return sketches.merchant_reach(table(spark, data_dir, "user_log"))


def approx_rolling_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active users per category from stored daily sketches."""
    log_path = table_path(data_dir, "user_log")
    return exports.sketch_daily_users(spark, log_path, scratch_path(spark, "sketches"))


def approx_hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heavy hitters: items that account for at least 0.1% of all engagement."""
    return sketches.hot_items(table(spark, data_dir, "user_log"))


def approx_pair_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of activity per user-merchant pair, for outlier detection."""
    return sketches.pair_quantiles(table(spark, data_dir, "user_log"))
