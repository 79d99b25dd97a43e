"""Plans for detecting crawlers and fake buyers and measuring their impact on rankings."""

from pyspark.sql import DataFrame, SparkSession

from cartlens.analytics import lookalikes, suspects
from cartlens.sources.data_folder import table


def click_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that click many items in a day with little other activity."""
    return suspects.click_bursts(table(spark, data_dir, "user_log"))


def approx_similar_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of accounts with near-identical purchases, a sign of fake orders."""
    return lookalikes.similar_shoppers(table(spark, data_dir, "user_log"))


def shopper_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group similar accounts into suspected fraud rings, each to be investigated as one case."""
    return suspects.shopper_rings(table(spark, data_dir, "user_log"))


def top_items_without_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the sale-day item ranking with and without crawlers and lookalike accounts."""
    return suspects.top_items_without_suspects(table(spark, data_dir, "user_log"))
