"""Infer whether users of unknown age are under 30 by label propagation through merchants."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions.predicates import (
    is_engagement,
    is_known,
    is_young,
    all_not_null,
)
from cartlens.operators.graphs import WeightedEdges, iterate
from cartlens.operators.joins import lookup_join
from cartlens.sources.scratch import materialize


def propagate_young_score(
    log: DataFrame, info: DataFrame, iterations: int = 10
) -> DataFrame:
    """Return ``(user_id, merchants, young_score)`` for every engaged user of unknown age.

    Users known to be under 30 score 1, other known users 0, and the rest start at 0.5. Each
    iteration sets a merchant's score to the mean of its users, then an unknown user's score to the
    mean of their merchants. Known scores are fixed, so their contribution is precomputed and only
    the edges of unknown users are rescanned.
    """
    engagements = log.filter(is_engagement() & all_not_null("user_id", "seller_id"))
    seed_labels = (
        info.filter(is_known("age_range"))
        .groupBy("user_id")
        .agg(F.bool_and(is_young()).alias("young"))
    )
    edges = materialize(
        lookup_join(
            engagements.select("user_id", "seller_id"), seed_labels, ["user_id"], "left"
        ).distinct()
    )
    merchants = edges.groupBy("seller_id").agg(
        F.count("*").alias("users"), F.count_if("young").alias("young_users")
    )
    unlabelled = edges.filter(F.col("young").isNull()).drop("young")
    users = unlabelled.groupBy("user_id").agg(F.count("*").alias("merchants"))
    weighted_edges = materialize(
        lookup_join(
            lookup_join(unlabelled, merchants, ["seller_id"]), users, ["user_id"]
        ).selectExpr(
            "seller_id AS source",
            "user_id AS target",
            "1 / users / merchants AS weight",
            "young_users / users / merchants AS bonus",
        )
    )
    to_users = WeightedEdges(weighted_edges)
    to_merchants = WeightedEdges(
        weighted_edges.selectExpr("target AS source", "source AS target", "1 AS weight")
    )
    scores = iterate(
        users.select(F.col("user_id").alias("node"), F.lit(0.5).alias("value")),
        lambda user_scores: to_users.spread(to_merchants.spread(user_scores)),
        iterations,
        save_every=3,
    )
    # Clamp to 1, since accumulated floating-point error can push a score slightly above it.
    young_score = F.least("value", F.lit(1.0)).alias("young_score")
    return users.join(
        scores.select(F.col("node").alias("user_id"), young_score), "user_id"
    )
