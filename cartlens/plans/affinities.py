"""Affinity analysis of items, merchants and shoppers, based on the activity log."""

from pyspark.sql import DataFrame, SparkSession

from cartlens.analytics import age_inference, baskets, flows, markets
from cartlens.sources.data_folder import table, tables


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item pairs that co-occur in baskets, with lift, for bundling and cross-selling."""
    return baskets.items_bought_together(table(spark, data_dir, "user_log"))


def item_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group items into connected components of the co-purchase graph."""
    return baskets.item_families(table(spark, data_dir, "user_log"))


def similar_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merchant's ten most similar merchants by buyer overlap."""
    return baskets.similar_merchants(table(spark, data_dir, "user_log"))


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of the categories that shoppers buy from, for joint promotions."""
    return baskets.frequent_category_sets(table(spark, data_dir, "user_log"))


def merchant_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score merchants by incoming buyer transitions from other merchants."""
    return flows.merchant_flow_rank(table(spark, data_dir, "user_log"))


def merchant_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect merchant communities based on shared buyers."""
    return markets.merchant_communities(table(spark, data_dir, "user_log"))


def propagate_young_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the likelihood that each shopper of unknown age is under 30."""
    return age_inference.propagate_young_score(
        *tables(spark, data_dir, "user_log", "user_info")
    )
