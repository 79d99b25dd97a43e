"""Demographic reports, and log exports enriched with user profiles or filtered by user."""

from pyspark.sql import DataFrame, SparkSession

from cartlens.analytics import demographics
from cartlens.jobs import exports, reports
from cartlens.sources.data_folder import table_paths, tables
from cartlens.sources.scratch import scratch_path

_LOG_AND_PROFILES = ("user_log", "user_info")


def purchase_share_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of sale-day purchases by buyer gender."""
    inputs = table_paths(data_dir, *_LOG_AND_PROFILES)
    return reports.purchase_share(
        spark, "gender", *inputs, scratch_path(spark, "shares")
    )


def purchase_share_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of sale-day purchases by buyer age band."""
    inputs = table_paths(data_dir, *_LOG_AND_PROFILES)
    return reports.purchase_share(
        spark, "age_range", *inputs, scratch_path(spark, "shares")
    )


def buyer_share_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of distinct buyers by gender across the full log."""
    return reports.buyer_share(
        spark, "gender", *table_paths(data_dir, *_LOG_AND_PROFILES)
    )


def buyer_share_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of distinct buyers by age band across the full log."""
    return reports.buyer_share(
        spark, "age_range", *table_paths(data_dir, *_LOG_AND_PROFILES)
    )


def purchase_demographic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sale-day purchases and buyers by age and gender, including subtotals and unknowns."""
    return demographics.purchase_demographic_cube(
        *tables(spark, data_dir, *_LOG_AND_PROFILES)
    )


def merchant_age_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each merchant's buyer age distribution with that of the marketplace."""
    return demographics.merchant_age_mix(*tables(spark, data_dir, *_LOG_AND_PROFILES))


def join_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every log event with the shopper's age band and gender."""
    inputs = table_paths(data_dir, *_LOG_AND_PROFILES)
    return exports.join_profiles(spark, *inputs, scratch_path(spark, "log"))


def exclude_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full log, excluding users listed in ``skip_users``."""
    inputs = table_paths(data_dir, "user_log", "skip_users")
    return exports.exclude_users(spark, *inputs, scratch_path(spark, "log"))
