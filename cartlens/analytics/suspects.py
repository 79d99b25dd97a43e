"""Detection of accounts that distort the reports: crawlers and rings of fake buyers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.analytics.audiences import exclude_users
from cartlens.analytics.lookalikes import lookalike_edges
from cartlens.analytics.rankings import DEFAULT_TOP_K, compare_rankings, item_counts
from cartlens.functions.days import is_valid_day
from cartlens.functions.predicates import is_action, is_engagement, on_day, all_not_null
from cartlens.operators.graphs import connected_components
from cartlens.operators.joins import lookup_join
from cartlens.schemas import CLICK, SALE_DAY
from cartlens.sources.scratch import materialize


def click_bursts(
    log: DataFrame, min_items: int = 50, min_click_percent: int = 95
) -> DataFrame:
    """Find user-days with at least ``min_items`` distinct items clicked and little other activity.

    Row counts filter out most user-days first, so distinct counts run only on the remainder.
    """
    user_day_keys = ["user_id", "time_stamp"]
    candidates = materialize(
        log.filter(all_not_null("user_id") & is_valid_day(F.col("time_stamp")))
        .groupBy(*user_day_keys)
        .agg(
            F.count("*").alias("actions"),
            F.count_if(is_action(CLICK)).alias("n_clicks"),
        )
        .filter(F.col("n_clicks") >= min_items)
        .filter(100 * F.col("n_clicks") >= min_click_percent * F.col("actions"))
    )
    clicks = log.filter(is_action(CLICK)).select(*user_day_keys, "item_id", "seller_id")
    return (
        lookup_join(clicks, candidates, user_day_keys)
        .groupBy(*candidates.columns)
        .agg(
            F.count_distinct("item_id").alias("items_clicked"),
            F.count_distinct("seller_id").alias("merchants_clicked"),
        )
        .filter(F.col("items_clicked") >= min_items)
    )


def shopper_rings(log: DataFrame) -> DataFrame:
    """Find connected components of accounts with near-duplicate purchases.

    Returns ``(user_id, ring_id, ring_size)``.
    """
    return connected_components(lookalike_edges(log)).toDF(
        "user_id", "ring_id", "ring_size"
    )


def suspect_accounts(log: DataFrame) -> DataFrame:
    """Build a skip list of users with a click burst or a look-alike account."""
    lookalikes = lookalike_edges(log).select(F.explode(F.array("a", "b")))
    return click_bursts(log).select("user_id").union(lookalikes).distinct()


def top_items_without_suspects(
    log: DataFrame, day: str = SALE_DAY, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Compare the day's top items with (``reported``) and without (``cleaned``) suspect users."""
    actions = log.filter(on_day(day) & is_engagement()).drop(
        "cat_id", "seller_id", "brand_id"
    )
    cleaned_actions = exclude_users(actions, materialize(suspect_accounts(log)))
    counts = {
        "reported": item_counts(actions, day),
        "cleaned": item_counts(cleaned_actions, day),
    }
    return compare_rankings(counts, "item_id", k)
