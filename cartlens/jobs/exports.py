"""Jobs that export tables derived from the full activity log."""

from pyspark.sql import DataFrame, SparkSession

from cartlens.analytics import audiences, sketches
from cartlens.analytics.features import FillStrategy, pair_features
from cartlens.sources import files
from cartlens.sources.readers import read_log, read_pairs, read_profiles, read_skip_list
from cartlens.sources.writers import write_csv, write_table


def join_profiles(
    spark: SparkSession, log: str, profiles: str, output: str
) -> DataFrame:
    """Write the log enriched with each user's age band and gender."""
    enriched = audiences.join_profiles(
        read_log(spark, log), read_profiles(spark, profiles)
    )
    return write_table(enriched, output)


def exclude_users(
    spark: SparkSession, log: str, skip_list: str, output: str
) -> DataFrame:
    """Write the log, excluding actions by users on the skip list."""
    filtered = audiences.exclude_users(
        read_log(spark, log), read_skip_list(spark, skip_list)
    )
    return write_table(filtered, output)


def build_features(
    spark: SparkSession,
    pairs: str,
    log: str,
    profiles: str,
    output: str,
    fill: FillStrategy = "forward",
) -> DataFrame:
    """Write the ten features of each user-merchant pair as CSV.

    By default, missing features are forward-filled from the nearest preceding row, even if that
    row belongs to another user.
    """
    inputs = (
        read_pairs(spark, pairs),
        read_log(spark, log),
        read_profiles(spark, profiles),
    )
    files.require_empty_folder(spark, output)
    return write_csv(pair_features(*inputs, fill), output)


def sketch_daily_users(spark: SparkSession, log: str, output: str) -> DataFrame:
    """Write a distinct-user sketch per category and day, and return rolling counts from them."""
    daily_sketches = write_table(
        sketches.daily_user_sketches(read_log(spark, log)), output
    )
    return sketches.rolling_users(daily_sketches)


def users_between(
    spark: SparkSession, saved: str, first_day: str, last_day: str
) -> DataFrame:
    """Estimate distinct users per category over a date range from saved daily sketches."""
    return sketches.users_between(spark.read.parquet(saved), first_day, last_day)
