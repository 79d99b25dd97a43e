"""Market basket analysis: co-purchased items, similar merchants and frequent category sets.

A basket is the distinct items that one user buys on one valid day, across merchants. No baskets or
buyers are filtered out by size.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions.days import with_valid_day
from cartlens.functions.predicates import is_purchase, all_not_null
from cartlens.operators.cooccurrence import (
    top_k_similar_members,
    co_occurrence_links,
    co_occurring_pairs,
)
from cartlens.operators.graphs import connected_components
from cartlens.operators.itemsets import find_frequent_itemsets
from cartlens.sources.scratch import materialize


def distinct_purchases(log: DataFrame, column: str) -> DataFrame:
    """Return the distinct ``(user_id, column)`` pairs of all purchases, materialized for reuse."""
    purchases = log.filter(is_purchase() & all_not_null("user_id", column))
    return materialize(purchases.select("user_id", column).distinct())


def items_bought_together(log: DataFrame) -> DataFrame:
    """Return item pairs found in at least two baskets. A ``lift`` of 1 indicates independence."""
    baskets = _baskets(log)
    num_baskets = baskets.agg(F.count_distinct("group")).scalar()
    lift_numerator = F.col("together").cast("double") * num_baskets
    return (
        co_occurring_pairs(baskets)
        .toDF("item_a", "item_b", "together", "baskets_a", "baskets_b")
        .withColumn(
            "lift",
            lift_numerator / (F.col("baskets_a").cast("double") * F.col("baskets_b")),
        )
    )


def item_families(log: DataFrame) -> DataFrame:
    """Group items into connected components, linking those that share at least two baskets."""
    components = connected_components(co_occurrence_links(_baskets(log)))
    return components.toDF("item_id", "family_id", "family_size")


def similar_merchants(log: DataFrame, k: int = 10) -> DataFrame:
    """Return each merchant's top ``k`` neighbours by Jaccard similarity (min. 2 shared buyers)."""
    neighbours = top_k_similar_members(
        distinct_purchases(log, "seller_id").toDF("group", "member"), k
    )
    output_cols = (
        "seller_id",
        "other_seller_id",
        "shared_buyers",
        "jaccard",
        "neighbour_rank",
    )
    return neighbours.toDF(*output_cols)


def frequent_category_sets(
    log: DataFrame, min_buyers: int = 5, support_divisor: int = 200
) -> DataFrame:
    """Return category sets with buyers >= ``min_buyers`` and support >= ``1 / support_divisor``."""
    user_categories = distinct_purchases(log, "cat_id")
    num_buyers = user_categories.select("user_id").distinct().count()
    min_count = max(min_buyers, math.ceil(num_buyers / support_divisor))
    return find_frequent_itemsets(
        user_categories.toDF("group", "member"), min_count
    ).select(
        F.array_join(F.col("members").cast("array<string>"), ",").alias("cat_ids"),
        F.size("members").alias("set_size"),
        F.col("count").alias("buyers"),
        (F.col("count") / num_buyers).alias("support"),
    )


def _baskets(log: DataFrame) -> DataFrame:
    purchases = with_valid_day(
        log.filter(is_purchase() & all_not_null("user_id", "item_id"))
    )
    basket = F.struct("user_id", "day").alias("group")
    item = F.col("item_id").alias("member")
    return materialize(purchases.select(basket, item).distinct())
