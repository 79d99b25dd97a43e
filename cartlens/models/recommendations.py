"""Recommend merchants that a user has not visited yet.

Merchants are grouped by category, plus one global group of all merchants (``shelf``). The model
computes each user's preference for the groups they browse (``taste``) and each merchant's weight in
its groups (``appeal``). A merchant's score for a user is the maximum product of the two.

The top k is exact and needs no cross join of users and merchants. Each group is scanned by
descending weight in growing rank windows, and a user is pruned from a group once no remaining
merchant can enter their current top k.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions.days import is_valid_day
from cartlens.functions.predicates import all_not_null
from cartlens.operators.joins import is_broadcastable, lookup_join, prefilter
from cartlens.operators.ordering import running_totals
from cartlens.operators.ranking import ranking_order, top_k_per_group
from cartlens.schemas import SALE_DAY
from cartlens.sources.scratch import materialize, release, replace_materialized

# Every user's preference for the global group: a fallback once their categories are exhausted.
_GLOBAL_PREFERENCE_WEIGHT = 0.01

_INITIAL_RANK_WINDOW = 4
_RANK_WINDOW_GROWTH = 8
_RANKS_PER_BLOCK = 256
_ROWS_PER_TASK = 300_000


def recommend_merchants(
    log: DataFrame, before: str = SALE_DAY, k: int = 10
) -> DataFrame:
    """Recommend ``k`` unvisited merchants to each user active before the cutoff day.

    Returns ``(user_id, pick_rank, seller_id, score)``.
    """
    day = F.col("time_stamp")
    history = log.filter(
        all_not_null("user_id", "seller_id") & (day < before) & is_valid_day(day)
    )
    visits = materialize(history.select("user_id", "seller_id", "cat_id").distinct())
    visited = materialize(visits.drop("cat_id").distinct())
    # The global group has a null category. Wrapping it in a struct makes the join key null-safe.
    group_visits = visits.filter(all_not_null("cat_id")).unionByName(
        visited, allowMissingColumns=True
    )
    group_visits = group_visits.withColumn("shelf", F.struct("cat_id"))
    return _top_k_unvisited(
        _compute_user_preferences(group_visits),
        _compute_merchant_weights(group_visits, visited),
        visited,
        k,
    )


def _compute_user_preferences(group_visits: DataFrame) -> DataFrame:
    """Return ``(user_id, shelf, taste)``. Visit counts are squared to downweight one-off visits."""
    counts = materialize(group_visits.groupBy("user_id", "shelf").count())
    weight = F.when(all_not_null("shelf.cat_id"), F.pow("count", 2))
    totals = counts.groupBy("user_id").agg(F.sum(weight).alias("total"))
    preference = F.coalesce(weight / F.col("total"), F.lit(_GLOBAL_PREFERENCE_WEIGHT))
    return lookup_join(counts, totals, ["user_id"]).select(
        "user_id", "shelf", preference.alias("taste")
    )


def _compute_merchant_weights(group_visits: DataFrame, visited: DataFrame) -> DataFrame:
    """Return ``(shelf, seller_id, appeal)``: share of group visits, scaled by global popularity."""
    counts = materialize(group_visits.groupBy("shelf", "seller_id").count())
    totals = counts.groupBy("shelf").agg(F.sum("count").alias("total"))
    visitor_counts = counts.filter("shelf.cat_id IS NULL")
    popularity = F.sqrt(F.col("count") / visited.count()).alias("renown")
    joined = lookup_join(counts, totals, ["shelf"])
    joined = lookup_join(
        joined, visitor_counts.select("seller_id", popularity), ["seller_id"]
    )
    return joined.selectExpr("shelf", "seller_id", "count / total * renown AS appeal")


def _top_k_unvisited(
    preferences: DataFrame, merchant_weights: DataFrame, visited: DataFrame, k: int
) -> DataFrame:
    by_weight = ranking_order("seller_id", "appeal")
    ranked = materialize(
        running_totals(merchant_weights, by_weight, {"place": F.lit(1)}, by=["shelf"])
    )
    ranked = ranked.withColumn("block", F.expr(f"place DIV {_RANKS_PER_BLOCK}"))
    top_k = visited.selectExpr(
        "user_id", "0 AS pick_rank", "seller_id", "0D AS score"
    ).limit(0)
    start_rank = 1
    end_rank = _INITIAL_RANK_WINDOW
    candidate_blocks = preferences
    finalized = top_k
    while True:
        rank_window = materialize(
            ranked.filter(F.col("place").between(start_rank, end_rank)).drop("place")
        )
        block_bounds = rank_window.groupBy("shelf", "block").agg(
            F.max("appeal").alias("best")
        )
        thresholds = top_k.filter(F.col("pick_rank") == k).selectExpr(
            "user_id", "score AS to_beat"
        )
        candidate_blocks = replace_materialized(
            candidate_blocks,
            lookup_join(
                lookup_join(preferences, thresholds, ["user_id"], "left"),
                block_bounds,
                ["shelf"],
            )
            .filter("to_beat IS NULL OR taste * best >= to_beat")
            .select("user_id", "shelf", "taste", "block", "to_beat"),
        )
        if candidate_blocks.isEmpty():
            release(rank_window, candidate_blocks)
            return finalized.unionByName(top_k)
        candidates = _score_candidates(candidate_blocks, rank_window, top_k, visited)
        by_score = ranking_order("seller_id", "score")
        next_top_k = top_k_per_group(candidates, ["user_id"], by_score, k, "pick_rank")
        previous_top_k = top_k
        top_k = materialize(next_top_k.select(*top_k.columns))
        release(rank_window)
        # Users pruned from every group have their final top k and skip later iterations.
        newly_finalized = previous_top_k.join(
            top_k.filter("pick_rank = 1"), "user_id", "left_anti"
        )
        finalized = finalized.unionByName(newly_finalized)
        # Weights decrease within a group, so if any block meets the threshold, the first one does.
        first_blocks = candidate_blocks.filter(
            F.col("block") == start_rank // _RANKS_PER_BLOCK
        )
        preferences = first_blocks.select("user_id", "shelf", "taste")
        start_rank = end_rank + 1
        end_rank = end_rank * _RANK_WINDOW_GROWTH


def _score_candidates(
    candidate_blocks: DataFrame,
    rank_window: DataFrame,
    top_k: DataFrame,
    visited: DataFrame,
) -> DataFrame:
    """Return ``(user_id, seller_id, score)``: each remaining user's top k and new candidates."""
    seen = prefilter(visited, rank_window, ["seller_id"]).withColumn(
        "seen", F.lit(True)
    )
    known_pairs = top_k.drop("pick_rank").unionByName(seen, allowMissingColumns=True)
    known_pairs = prefilter(
        known_pairs, candidate_blocks, ["user_id"]
    ).withColumnRenamed("seller_id", "known_id")
    combined = candidate_blocks.unionByName(known_pairs, allowMissingColumns=True)
    if is_broadcastable(rank_window):
        # Partition by user before the join fans out, to avoid shuffling its much larger output.
        parallelism = combined.sparkSession.sparkContext.defaultParallelism
        max_rows = candidate_blocks.count() + top_k.count() + visited.count()
        combined = combined.repartition(
            max(max_rows // _ROWS_PER_TASK, parallelism), "user_id"
        )
    return (
        lookup_join(combined, rank_window, ["shelf", "block"], "left")
        .withColumn("score", F.expr("coalesce(score, taste * appeal)"))
        .filter("to_beat IS NULL OR score >= to_beat")
        .groupBy("user_id", F.coalesce("known_id", "seller_id").alias("seller_id"))
        .agg(F.max("score").alias("score"), F.max("seen").alias("seen"))
        .filter("seen IS NULL")
        .drop("seen")
    )
