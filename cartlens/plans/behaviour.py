"""Shopper behaviour over time: activity summaries, loyalty and funnels."""

from pyspark.sql import DataFrame, SparkSession

from cartlens.analytics import funnels, loyalty, summaries
from cartlens.sources.data_folder import table


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the breadth, frequency and recency of each shopper's activity."""
    return summaries.user_activity_summary(table(spark, data_dir, "user_log"))


def item_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's most frequent merchant, category and brand in the log."""
    return summaries.item_catalog(table(spark, data_dir, "user_log"))


def category_brand_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sale-day purchases and buyers by category and brand, with subtotals."""
    return summaries.category_brand_rollup(table(spark, data_dir, "user_log"))


def sale_day_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merchant's sale-day purchase lift over its daily average."""
    return summaries.sale_day_lift(table(spark, data_dir, "user_log"))


def merchant_rolling_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merchant's engagement and distinct users over a trailing seven-day window."""
    return summaries.merchant_rolling_activity(table(spark, data_dir, "user_log"))


def sale_day_new_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user-merchant pairs whose first purchase was on the sale day."""
    return loyalty.sale_day_new_buyers(table(spark, data_dir, "user_log"))


def new_buyer_repeat_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merchant's 90-day repeat purchase rate among past new buyers."""
    return loyalty.new_buyer_repeat_rate(table(spark, data_dir, "user_log"))


def past_new_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return past new buyers with their activity up to the first purchase and a repeat label."""
    return loyalty.past_new_buyers(table(spark, data_dir, "user_log"))


def repurchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each merchant's repeat buyers and the days between their purchases."""
    return loyalty.repurchase_intervals(table(spark, data_dir, "user_log"))


def buyer_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count retained buyers per month for each cohort, defined by month of first purchase."""
    return loyalty.buyer_retention_cohorts(table(spark, data_dir, "user_log"))


def merchant_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each merchant's shoppers by funnel stage: click, cart or favourite, then purchase."""
    return funnels.merchant_funnel(table(spark, data_dir, "user_log"))


def presale_intent_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sale-day conversion rate of items saved beforehand, by lead time."""
    return funnels.presale_intent_conversion(table(spark, data_dir, "user_log"))


def purchase_last_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the latest preceding click, cart or favourite event."""
    return funnels.purchase_last_touch(table(spark, data_dir, "user_log"))
