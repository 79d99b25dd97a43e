"""Item and merchant rankings by engagement: add-to-cart, purchase and favourite actions.

Every action has a weight of 1, and log rows are not deduplicated.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.analytics.audiences import exclude_users, profile_row_counts
from cartlens.functions.days import is_valid_day
from cartlens.functions.predicates import (
    is_engagement,
    is_known,
    is_young,
    on_day,
    all_not_null,
)
from cartlens.operators.joins import lookup_join
from cartlens.operators.ordering import running_totals
from cartlens.operators.ranking import (
    ranking_order,
    count_by_key,
    grand_total,
    top_k,
    top_k_per_group,
)
from cartlens.schemas import SALE_DAY

DEFAULT_TOP_K = 100


def item_counts(log: DataFrame, day: str = SALE_DAY) -> DataFrame:
    """Count engagements on ``day`` as ``(item_id, count)``. Supports streaming input."""
    return count_by_key(log.filter(on_day(day) & is_engagement()), "item_id")


def top_items(log: DataFrame, day: str = SALE_DAY, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top ``k`` items by engagement on ``day``."""
    return top_k(item_counts(log, day), "item_id", k)


def young_merchant_counts(
    log: DataFrame, info: DataFrame, day: str = SALE_DAY
) -> DataFrame:
    """Count engagements on ``day`` by users under 30 as ``(seller_id, count)``.

    Each action counts once per matching profile row.
    """
    return _profiled_merchant_counts(log, info.filter(is_young()), day)


def top_young_merchants(
    log: DataFrame, info: DataFrame, day: str = SALE_DAY, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top ``k`` merchants on ``day`` among users known to be under 30."""
    return top_k(young_merchant_counts(log, info, day), "seller_id", k)


def unlisted_merchant_counts(
    log: DataFrame, skip_users: DataFrame, day: str = SALE_DAY
) -> DataFrame:
    """Count engagements on ``day`` as ``(seller_id, count)``, excluding ``skip_users``.

    Actions without a merchant are counted under a null id, so the counts sum to all matching rows.
    """
    actions = log.filter(on_day(day) & is_engagement()).select("user_id", "seller_id")
    return exclude_users(actions, skip_users).groupBy("seller_id").count()


def top_merchants(counts: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top ``k`` merchants by count, ignoring a null ``seller_id``."""
    return top_k(counts.filter(all_not_null("seller_id")), "seller_id", k)


def top_merchants_excluding(
    log: DataFrame, skip_users: DataFrame, day: str = SALE_DAY, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top ``k`` merchants by engagement on ``day``, excluding ``skip_users``."""
    return top_merchants(unlisted_merchant_counts(log, skip_users, day), k)


def matched_event_count(
    log: DataFrame, skip_users: DataFrame, day: str = SALE_DAY
) -> DataFrame:
    """Count the events that pass the day, action and skip-list filters as ``n_events``."""
    per_user = log.filter(on_day(day) & is_engagement()).groupBy("user_id").count()
    unlisted = per_user.join(
        skip_users.select("user_id").distinct(), "user_id", "left_anti"
    )
    return unlisted.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("n_events"))


def daily_top_items(log: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top ``k`` items for each valid day, with ``item_rank``."""
    actions = log.filter(
        is_engagement() & all_not_null("item_id") & is_valid_day(F.col("time_stamp"))
    )
    counts = actions.groupBy("time_stamp", "item_id").count()
    return top_k_per_group(
        counts, ["time_stamp"], ranking_order("item_id"), k, "item_rank"
    )


def top_items_per_merchant(
    log: DataFrame, day: str = SALE_DAY, k: int = 10
) -> DataFrame:
    """Return each merchant's top ``k`` items on ``day``, with their ``share`` of its engagement."""
    actions = log.filter(
        on_day(day) & is_engagement() & all_not_null("seller_id", "item_id")
    )
    counts = actions.groupBy("seller_id", "item_id").count()
    totals = counts.groupBy("seller_id").agg(F.sum("count").alias("total"))
    return (
        top_k_per_group(counts, ["seller_id"], ranking_order("item_id"), k, "item_rank")
        .join(totals, "seller_id")
        .withColumn("share", F.col("count") / F.col("total"))
        .drop("total")
    )


def top_merchants_by_segment(
    log: DataFrame, info: DataFrame, day: str = SALE_DAY, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top ``k`` merchants on ``day`` for each known age range and gender."""
    segment_cols = ["age_range", "gender"]
    known_profiles = info.filter(is_known("age_range") & is_known("gender"))
    counts = _profiled_merchant_counts(log, known_profiles, day, segment_cols)
    return top_k_per_group(
        counts, segment_cols, ranking_order("seller_id"), k, "merchant_rank"
    )


def young_ranking_reconciliation(
    log: DataFrame,
    info: DataFrame,
    skip_users: DataFrame,
    day: str = SALE_DAY,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Compare counts and ranks for merchants in the top ``k`` by known age or by skip list.

    The rankings differ because the skip list is stale and does not exclude users without a profile.
    """
    rankings = {
        "young": young_merchant_counts(log, info, day),
        "unlisted": unlisted_merchant_counts(
            log.filter(all_not_null("seller_id")), skip_users, day
        ),
    }
    return compare_rankings(rankings, "seller_id", k)


def compare_rankings(counts: Mapping[str, DataFrame], key: str, k: int) -> DataFrame:
    """Return ``NAME_count`` and ``NAME_rank`` from each count table, for keys in any top ``k``.

    Ranks are not capped at ``k``. A key missing from a table gets a count of 0 and a null rank.
    """
    tagged = (df.withColumn("ranking", F.lit(name)) for name, df in counts.items())
    unioned = reduce(DataFrame.unionByName, tagged)
    ranked = running_totals(
        unioned, ranking_order(key), {"rank": F.lit(1)}, by=["ranking"]
    )
    pivot_cols = (
        F.max(F.when(F.col("ranking") == name, F.col(metric))).alias(f"{name}_{metric}")
        for name in counts
        for metric in ("count", "rank")
    )
    return (
        ranked.groupBy(key)
        .agg(*pivot_cols, F.min("rank").alias("best_rank"))
        .filter(F.col("best_rank") <= k)
        .drop("best_rank")
        .fillna(0, [f"{name}_count" for name in counts])
    )


def item_concentration(log: DataFrame) -> DataFrame:
    """Rank all items by engagement over the whole log, with their cumulative ``running_share``."""
    counts = count_by_key(log.filter(is_engagement()), "item_id")
    running_sums = {"item_rank": F.lit(1), "so_far": F.col("count")}
    ranked = running_totals(counts, ranking_order("item_id"), running_sums)
    running_share = F.col("so_far") / grand_total(ranked, "count")
    return ranked.select(
        "item_id", "count", "item_rank", running_share.alias("running_share")
    )


def _profiled_merchant_counts(
    log: DataFrame, info: DataFrame, day: str, by: Sequence[str] = ()
) -> DataFrame:
    actions = log.filter(
        on_day(day) & is_engagement() & all_not_null("user_id", "seller_id")
    )
    weights = profile_row_counts(info, by)
    weighted = lookup_join(actions.select("user_id", "seller_id"), weights, ["user_id"])
    return weighted.groupBy(*by, "seller_id").agg(F.sum("weight").alias("count"))
