"""PageRank over the graph of buyer transitions between merchants.

The weight of the edge from A to B is the number of distinct users who bought from A on some day and
from B on their next purchase day.

An account that buys from thousands of merchants on consecutive purchase days would add millions of
edges. To avoid enumerating them, its merchants are grouped into *bundles*: intermediate nodes keyed
by the account and the set of days it bought from them. Scores then propagate along
merchant -> bundle -> bundle -> merchant, which gives exactly the same result.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.days import with_valid_day
from cartlens.functions.predicates import is_purchase, all_not_null
from cartlens.operators.graphs import WeightedEdges, iterate, sum_by_node
from cartlens.operators.joins import block_join, lookup_join
from cartlens.sources.scratch import materialize


class _BundleEdges(NamedTuple):
    """The edges into, between and out of bundles, each as ``(source, target, weight)``."""

    into: DataFrame
    between: DataFrame
    out_of: DataFrame


def merchant_flow_rank(
    log: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    bundle_above: int = 1000,
) -> DataFrame:
    """Run PageRank for a fixed number of iterations and return ``(seller_id, score)``.

    The scores sum to 1. Accounts with more than ``bundle_above`` merchants on each of two
    consecutive purchase days are routed through bundles, which affects cost but not the result.
    """
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    visits = _purchase_visits(log, bundle_above)
    bundles = _build_bundle_edges(visits.filter("bundled"))
    links = materialize(_build_direct_edges(visits.filter("NOT bundled"), bundles))
    merchants = materialize(_outgoing_weights(visits, links, bundles))
    num_merchants, dangling_id = merchants.agg(
        F.count("*"), F.expr("min(node) FILTER (WHERE value = 0)")
    ).first()
    uniform_prob = 1 / max(num_merchants, 1)

    # Dangling nodes (merchants without outgoing edges) all redistribute their score uniformly.
    # Until the last iteration they are therefore merged into one node that links to every merchant.
    dangling_node = F.lit(dangling_id).cast("long")
    merged_node = F.when(F.col("value") == 0, dangling_node).otherwise(F.col("node"))
    teleport_edges = merchants.select(
        F.coalesce(dangling_node, "node").alias("source"),
        F.col("node").alias("target"),
        F.lit(0.0 if dangling_id is None else damping * uniform_prob).alias("weight"),
        F.lit((1 - damping) * uniform_prob).alias("bonus"),
    )

    def normalize_and_damp(edges: DataFrame) -> DataFrame:
        out_weights = merchants.filter("value > 0").toDF("source", "total")
        damped_weight = damping * F.col("weight") / F.col("total")
        return (
            lookup_join(edges, out_weights, ["source"])
            .withColumn("weight", damped_weight)
            .drop("total")
        )

    def merge_dangling_targets(edges: DataFrame) -> DataFrame:
        node_mapping = merchants.select("node", merged_node).toDF("target", "pooled")
        remapped = lookup_join(edges, node_mapping, ["target"]).withColumn(
            "target", F.col("pooled")
        )
        return materialize(remapped.drop("pooled"))

    links = materialize(
        normalize_and_damp(links)
        .withColumn("bonus", F.lit(0.0))
        .unionByName(teleport_edges)
    )
    bundles = bundles and bundles._replace(
        into=materialize(normalize_and_damp(bundles.into))
    )
    remapped_bundles = bundles and bundles._replace(
        out_of=merge_dangling_targets(bundles.out_of)
    )
    scores = sum_by_node(
        merchants.select(merged_node, F.lit(uniform_prob)).toDF("node", "value")
    )
    merged_step = _PageRankStep(merge_dangling_targets(links), remapped_bundles)
    scores = iterate(
        scores, merged_step, iterations - 1, save_every=1 if bundles else 5
    )
    return _PageRankStep(links, bundles)(scores).toDF("seller_id", "score")


class _PageRankStep:
    """One PageRank iteration, propagating scores along direct edges and through bundles."""

    def __init__(self, links: DataFrame, bundles: _BundleEdges | None):
        self._direct = WeightedEdges(links)
        self._legs = bundles and [WeightedEdges(edges) for edges in bundles]

    def __call__(self, scores: DataFrame) -> DataFrame:
        contributions = self._direct.send(scores)
        if self._legs:
            into, between, out_of = self._legs
            contributions = contributions.union(
                out_of.send(between.spread(into.spread(scores)))
            )
        return sum_by_node(contributions)


def _purchase_visits(log: DataFrame, bundle_above: int) -> DataFrame:
    """Deduplicate purchases by user, merchant (``node``) and day, and add the next purchase day.

    ``today`` and ``next`` are ``struct(day, merchants)``. Each user's window partition has one row
    per day.
    """
    purchases = with_valid_day(
        log.filter(is_purchase() & all_not_null("user_id", "seller_id"))
    )
    visits = materialize(
        purchases.selectExpr("user_id", "day", "seller_id AS node").distinct()
    )
    user_window = Window.partitionBy("user_id")
    needs_bundling = (
        F.least("today.merchants", F.zeroifnull("next.merchants")) > bundle_above
    )
    purchase_days = (
        visits.groupBy("user_id", "day")
        .agg(F.struct("day", F.count("*").alias("merchants")).alias("today"))
        .withColumn("next", F.lead("today").over(user_window.orderBy("day")))
        .withColumn("bundled", F.bool_or(needs_bundling).over(user_window))
    )
    return materialize(lookup_join(visits, purchase_days, ["user_id", "day"]))


def _count_transitions(visits: DataFrame) -> DataFrame:
    """Count distinct users per transition between nodes on consecutive purchase days.

    Returns ``(source, target, weight)``.
    """
    sources = visits.filter(all_not_null("next")).selectExpr(
        "user_id", "next AS today", "node AS source"
    )
    targets = visits.selectExpr("user_id", "today", "node AS target")
    return (
        block_join(sources, targets, ["user_id", "today"], size="today.merchants")
        .groupBy("source", "target")
        .agg(F.count_distinct("user_id").alias("weight"))
    )


def _build_bundle_edges(visits: DataFrame) -> _BundleEdges | None:
    if visits.isEmpty():
        return None
    days = F.sort_array(
        F.collect_set("day").over(Window.partitionBy("user_id", "node"))
    )
    visits = materialize(
        visits.withColumn("bundle", F.struct("user_id", days.alias("days")))
    )
    in_edges = materialize(
        visits.selectExpr(
            "node AS source", "bundle AS target", "1L AS weight"
        ).distinct()
    )
    bundle_visits = visits.selectExpr(
        "user_id", "today", "next", "bundle AS node"
    ).distinct()
    return _BundleEdges(
        in_edges,
        materialize(_count_transitions(bundle_visits)),
        _reverse_edges(in_edges),
    )


def _build_direct_edges(visits: DataFrame, bundles: _BundleEdges | None) -> DataFrame:
    links = _count_transitions(visits).filter("source != target")
    if not bundles:
        return links
    # A bundle self-loop implies a self-loop on each of its merchants; cancel with negative weights.
    self_loops = bundles.between.filter("source = target").select("source")
    loop_members = lookup_join(bundles.out_of, self_loops, ["source"], "left_semi")
    return links.union(
        loop_members.selectExpr("target AS source", "target", "-weight AS weight")
    )


def _outgoing_weights(
    visits: DataFrame, links: DataFrame, bundles: _BundleEdges | None
) -> DataFrame:
    """Return every merchant's total outgoing edge weight as ``(node, value)``."""
    weights = visits.selectExpr("node", "0L AS value").union(
        links.select("source", "weight")
    )
    if bundles:
        bundle_sizes = sum_by_node(
            bundles.into.selectExpr("target AS node", "weight AS value")
        )
        bundle_out_weights = WeightedEdges(_reverse_edges(bundles.between)).spread(
            bundle_sizes
        )
        weights = weights.union(WeightedEdges(bundles.out_of).send(bundle_out_weights))
    return sum_by_node(weights)


def _reverse_edges(links: DataFrame) -> DataFrame:
    return links.selectExpr("target AS source", "source AS target", "weight")
