"""Streaming jobs over a directory of Parquet files.

Without an interval, a job processes the available files and stops; rerun it to pick up new ones.
With a trigger interval such as '1 minute', it keeps running.
"""

from typing import Literal

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession

from cartlens.analytics.rankings import DEFAULT_TOP_K
from cartlens.schemas import (
    ACTIVITY_FEATURES,
    DELIVERED_LINES,
    PAIR,
    PAIRS,
    SALE_DAY,
    USER_LOG,
)
from cartlens.sources.readers import read_log, read_pairs, read_profiles
from cartlens.sources.streams import read_stream, read_text_stream
from cartlens.streaming import activity, boards
from cartlens.streaming.scoring import live_scores


def stream_log_ingest(
    spark: SparkSession,
    deliveries: str,
    store: str,
    file_format: Literal["parquet", "text"] = "parquet",
    interval: str | None = None,
) -> DataFrame:
    """Ingest delivered lines exactly once into the day-partitioned log.

    Deliveries are either Parquet tables of lines or raw text files.
    """
    if file_format == "text":
        lines_df = read_text_stream(spark, deliveries)
    else:
        lines_df = read_stream(spark, deliveries, DELIVERED_LINES)
    ingested_df = activity.live_log(lines_df, store).run(interval)
    return ingested_df.select("line_id", *USER_LOG.names, "damaged")


def stream_top_items(
    spark: SparkSession,
    log: str,
    output: str,
    day: str = SALE_DAY,
    k: int = DEFAULT_TOP_K,
    interval: str | None = None,
) -> DataFrame:
    """Maintain a live leaderboard of the day's top k items."""
    return boards.live_top_items(read_stream(spark, log, USER_LOG), output, day, k).run(
        interval
    )


def stream_young_merchants(
    spark: SparkSession,
    log: str,
    profiles: str,
    output: str,
    day: str = SALE_DAY,
    k: int = DEFAULT_TOP_K,
    interval: str | None = None,
) -> DataFrame:
    """Maintain a live leaderboard of the day's top k merchants among users under 30."""
    actions_df = read_stream(spark, log, USER_LOG)
    profiles_df = read_profiles(spark, profiles)
    return boards.live_young_merchants(actions_df, profiles_df, output, day, k).run(
        interval
    )


def stream_buyer_mix(
    spark: SparkSession,
    log: str,
    profiles: str,
    output: str,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the gender and age distribution of distinct buyers."""
    actions_df = read_stream(spark, log, USER_LOG)
    profiles_df = read_profiles(spark, profiles)
    return boards.live_buyer_mix(actions_df, profiles_df, output).run(interval)


def stream_daily_merchant_activity(
    spark: SparkSession, log: str, output: str, interval: str | None = None
) -> DataFrame:
    """Maintain daily action counts per merchant, updating past days for late-arriving rows."""
    actions_df = read_stream(spark, log, USER_LOG)
    return activity.live_daily_merchant_activity(actions_df, output).run(interval)


def stream_pair_activity(
    spark: SparkSession, log: str, pairs: str, output: str, interval: str | None = None
) -> DataFrame:
    """Maintain the eight activity features for a watchlist of pairs."""
    actions_df = read_stream(spark, log, USER_LOG)
    watchlist_df = read_pairs(spark, pairs)
    stream = activity.live_pair_activity(actions_df, watchlist_df, output)
    return stream.run(interval).select(*PAIR, *ACTIVITY_FEATURES)


def stream_open_carts(
    spark: SparkSession, log: str, output: str, interval: str | None = None
) -> DataFrame:
    """Track items that were added to a cart and have not been purchased since."""
    return activity.live_open_carts(read_stream(spark, log, USER_LOG), output).run(
        interval
    )


def stream_score_pairs(
    spark: SparkSession,
    model: str,
    pairs: str,
    log: str,
    profiles: str,
    output: str,
    interval: str | None = None,
) -> DataFrame:
    """Score pairs as they arrive, using a saved model trained on unfilled features."""
    static_dfs = read_log(spark, log), read_profiles(spark, profiles)
    forest = RandomForestClassificationModel.load(model)
    return live_scores(
        read_stream(spark, pairs, PAIRS), forest, *static_dfs, output
    ).run(interval)
