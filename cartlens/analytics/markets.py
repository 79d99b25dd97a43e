"""Community detection: group merchants that share far more buyers internally than externally.

Each buyer links a merchant to their other merchants with a total edge weight of 1, so a crawler
counts no more than any other user. Every merchant starts in its own community, and labels propagate
through the buyers: each buyer propagates the labels of all communities they buy from. No edges are
pruned, the number of communities is unbounded, and merchant pairs are not enumerated for
high-degree ("wide") buyers.

In column names, ``home`` is the current community, ``market`` a candidate community, ``tie`` an
edge weight and ``surplus`` the modularity gain.
"""

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.analytics.baskets import distinct_purchases
from cartlens.functions.sampling import uniform
from cartlens.operators.joins import SaltedRows, block_join, lookup_join
from cartlens.operators.ranking import top_k_per_group
from cartlens.sources.scratch import materialize, release, replace_materialized

# A unit is the node being assigned: a merchant in the move step, a community in the merge step.
_UNIT_COLUMNS = ("unit", "degree", "home")
_BUYER_COLUMNS = ("user_id", "others")


def merchant_communities(
    log: DataFrame,
    merge_share: float = 0.15,
    tolerance: float = 0.05,
    wide_above: int = 256,
) -> DataFrame:
    """Assign a ``community_id`` and ``community_size`` to every merchant that has a buyer.

    Merchants move to the community with the highest modularity gain. Each community then merges
    into its best candidate if the edge weight between them is at least ``merge_share`` of its
    internal weight, which keeps a few incidental buyers from merging even small communities. Both
    steps repeat until at most a fraction ``tolerance`` of merchants or communities would change.
    A community's id is its smallest ``seller_id``.

    ``buyers`` and ``inside_share``, the fraction of a merchant's edge weight within its community,
    indicate membership strength. ``inside_share`` is null if its buyers bought nowhere else.

    Edge weights from buyers with more than ``wide_above`` merchants are aggregated once for all
    merchants with the same set of such buyers. This affects only performance.
    """
    purchases = distinct_purchases(log, "seller_id")
    graph = _CommunityGraph(purchases, wide_above)
    graph.settle(tolerance)
    while graph.merge(merge_share) > tolerance:
        graph.settle(tolerance)

    merchants = materialize(
        purchases.groupBy("seller_id")
        .agg(F.count("*").alias("buyers"))
        .join(graph.with_inside_share(), "seller_id", "left")
        .withColumn("home", F.coalesce("home", "seller_id"))
    )
    communities = merchants.groupBy("home").agg(
        F.min("seller_id").alias("community_id"), F.count("*").alias("community_size")
    )
    labelled = lookup_join(merchants, communities, ["home"])
    return labelled.select(
        "seller_id", "community_id", "community_size", "buyers", "inside_share"
    )


class _CommunityGraph:
    """Graph of merchants linked by shared buyers, each assigned to a ``home`` community.

    A merchant's ``degree`` is the sum of its edge weights. A community's ``volume`` is the sum of
    its merchants' degrees.
    """

    def __init__(self, purchases: DataFrame, wide_above: int):
        users = purchases.groupBy("user_id").agg((F.count("*") - 1).alias("others"))
        edges = materialize(
            lookup_join(purchases, users.filter("others > 0"), ["user_id"])
        )
        degrees = edges.groupBy("seller_id").agg(F.count("*").alias("degree"))
        self._placed = materialize(degrees.withColumn("home", F.col("seller_id")))
        self._merchants, self._total = self._placed.agg(
            F.count("*"), F.sum("degree")
        ).first()
        self._by_merchant = SaltedRows(edges, ["seller_id"])
        self._is_wide = F.col("others") >= wide_above
        self._has_wide = not edges.filter(self._is_wide).isEmpty()
        self._seeds = itertools.count()

    def settle(self, tolerance: float) -> None:
        """Move merchants until the number of unstable ones is within tolerance or plateaus."""
        previous = math.inf
        while (
            tolerance * self._merchants
            < (n_unstable := self._move())
            < (1 - tolerance) * previous
        ):
            previous = n_unstable

    def merge(self, merge_share: float) -> float:
        """Merge closely linked communities and return the fraction that were eligible to merge."""
        volumes = self._volumes()
        unit_buyers = lookup_join(self._per_buyer(), volumes, ["market"]).selectExpr(
            *_BUYER_COLUMNS,
            "market AS unit",
            "volume AS degree",
            "market AS home",
            "count AS stake",
        )
        weights = self._ties(unit_buyers)
        is_larger = F.expr(
            "(volume, xxhash64(market)) > (degree, xxhash64(home)) AS is_larger"
        )
        candidate = F.struct(self._surplus(), "market", "tie", is_larger)
        neighbour = F.when(F.expr("market != home"), candidate)
        targets = materialize(
            lookup_join(weights, volumes, ["market"])
            .groupBy("home")
            .agg(
                F.max(neighbour).alias("best"),
                F.expr("sum(IF(market = home, tie, 0)) AS inside"),
            )
        )
        can_merge = F.expr("best.surplus > 0") & (
            F.col("best.tie") >= merge_share * F.col("inside")
        )
        n_eligible, n_communities = targets.agg(
            F.count_if(can_merge), F.count("*")
        ).first()
        if n_eligible:
            merges = _drop_chained_merges(
                targets.filter(can_merge).select("home", "best.*")
            )
            updated = lookup_join(self._placed, merges, ["home"], "left")
            updated = updated.selectExpr(
                "seller_id", "degree", "coalesce(market, home) AS home"
            )
            self._placed = replace_materialized(self._placed, updated)
        release(weights, targets)
        return n_eligible / max(n_communities, 1)

    def with_inside_share(self) -> DataFrame:
        """Return ``(seller_id, home, inside_share)``, the intra-community share of edge weight."""
        edges = self._edges()
        per_buyer = edges.groupBy("user_id", "home").agg(
            F.count("*").alias("merchants")
        )
        return (
            lookup_join(edges, per_buyer, ["user_id", "home"])
            .groupBy("seller_id", "home")
            .agg(F.expr("avg((merchants - 1) / others) AS inside_share"))
        )

    def _move(self) -> int:
        """Run one move pass and count the unstable merchants, whose best community was another."""
        volumes = self._volumes()
        weights = self._ties(
            self._edges().selectExpr("*", "seller_id AS unit", "1 AS stake")
        )
        candidates = lookup_join(weights, volumes, ["market"]).withColumnRenamed(
            "unit", "seller_id"
        )
        sort_key = F.struct(
            self._surplus(), F.expr("market = home"), "market", "volume"
        )
        best = candidates.groupBy("seller_id").agg(F.max(sort_key).alias("best"))
        # Move to a smaller or equal-sized community only half the time, to prevent oscillation.
        should_move = F.expr("best.volume > volume") | (
            uniform(["seller_id"], next(self._seeds)) < 0.5
        )
        updated = (
            lookup_join(
                self._placed, volumes.withColumnRenamed("market", "home"), ["home"]
            )
            .join(best, "seller_id", "left")
            .select(
                "seller_id",
                "degree",
                F.coalesce(F.when(should_move, F.col("best.market")), "home").alias(
                    "home"
                ),
                F.expr("best.market != home").alias("restless"),
            )
        )
        self._placed = replace_materialized(self._placed, updated)
        release(weights)
        return self._placed.filter("restless").count()

    def _ties(self, unit_buyers: DataFrame) -> DataFrame:
        """Sum the edge weight (``tie``) from each unit to its current and candidate communities.

        ``unit_buyers`` has one row per unit and buyer, where ``stake`` is the number of the unit's
        merchants that the buyer purchased from.
        """
        per_buyer = self._per_buyer()
        is_wide = self._is_wide
        weights = (
            block_join(
                unit_buyers.filter(~is_wide),
                per_buyer.filter(~is_wide),
                _BUYER_COLUMNS,
                "others",
            )
            .groupBy(*_UNIT_COLUMNS, "market")
            .agg(F.expr("sum(stake * (count - int(market = home)) / others) AS tie"))
            .filter("tie > 0")
        )
        if not self._has_wide:
            return weights
        return self._with_wide_ties(
            weights, unit_buyers.filter(is_wide), per_buyer.filter(is_wide)
        )

    def _with_wide_ties(
        self, weights: DataFrame, unit_buyers: DataFrame, per_buyer: DataFrame
    ) -> DataFrame:
        """Add high-degree buyers' edge weights and the best candidates reachable only through them.

        Units with the same high-degree buyers and ``stake`` values form an equivalence class, keyed
        by a 128-bit fingerprint. Those buyers give every unit in a class the same weight to each
        community, so it is aggregated once per class.
        """
        unit_buyers = materialize(unit_buyers)
        hashes = (
            F.bit_xor(F.xxhash64(F.lit(seed), "user_id", "stake")) for seed in range(2)
        )
        aggs = F.struct(*hashes).alias("class"), F.expr(
            "sum(stake / others) AS to_itself"
        )
        units = materialize(unit_buyers.groupBy(*_UNIT_COLUMNS).agg(*aggs))
        unit_classes = units.select("unit", "class")
        exemplars = unit_classes.groupBy("class").agg(F.min("unit").alias("unit"))
        class_weights = materialize(
            block_join(
                lookup_join(unit_buyers, exemplars, ["unit"]),
                per_buyer,
                _BUYER_COLUMNS,
                "others",
            )
            .groupBy("class", "market")
            .agg(F.expr("sum(stake * count / others) AS wide_tie"))
        )
        # A class's weight to a unit's own community includes merchant self-loops, so subtract them.
        self_loop_offsets = units.selectExpr(*_UNIT_COLUMNS, "home", "-to_itself")
        candidates = self._offers(units, class_weights).selectExpr(
            *_UNIT_COLUMNS, "market", "0D"
        )
        combined = (
            weights.union(self_loop_offsets)
            .union(candidates)
            .groupBy(*_UNIT_COLUMNS, "market")
        )
        combined = materialize(combined.agg(F.sum("tie").alias("tie")))
        with_class = lookup_join(combined, unit_classes, ["unit"], "left")
        total_weights = materialize(
            lookup_join(with_class, class_weights, ["class", "market"], "left")
            .selectExpr(*_UNIT_COLUMNS, "market", "tie + zeroifnull(wide_tie) AS tie")
            .filter("tie > 0")
        )
        release(unit_buyers, units, class_weights, combined)
        return total_weights

    def _offers(self, units: DataFrame, class_weights: DataFrame) -> DataFrame:
        """Return each unit's top two communities based on high-degree buyers alone.

        One of the two may be its current community. Other buyers only add weight, so no other
        community can rank first unless they also link to it. At equal weight the lowest volume
        ranks first, and units with the same class and degree share a ranking.
        """
        weights = lookup_join(
            class_weights.toDF("class", "market", "tie"), self._volumes(), ["market"]
        )
        volume_order = [F.asc("volume"), F.desc("market")]
        smallest = top_k_per_group(weights, ["class", "tie"], volume_order, 2, "rank")
        class_degrees = units.select("class", "degree").distinct()
        candidates = lookup_join(smallest, class_degrees, ["class"]).withColumn(
            "home", F.lit(None)
        )
        gain_order = [self._surplus().desc(), F.desc("market")]
        best = top_k_per_group(candidates, ["class", "degree"], gain_order, 2, "rank")
        return lookup_join(
            units, best.select("class", "degree", "market"), ["class", "degree"]
        )

    def _per_buyer(self) -> DataFrame:
        return (
            self._edges()
            .groupBy(*_BUYER_COLUMNS, F.col("home").alias("market"))
            .count()
        )

    def _edges(self) -> DataFrame:
        return self._by_merchant.join(
            self._placed.select("seller_id", "degree", "home")
        )

    def _volumes(self) -> DataFrame:
        return self._placed.groupBy("home").sum("degree").toDF("market", "volume")

    def _surplus(self) -> Column:
        """Return the modularity gain (actual minus expected weight), rounded for determinism."""
        expected = (
            F.expr("double(degree) * (volume - IF(market = home, degree, 0))")
            / self._total
        )
        return F.round(F.col("tie") - expected, 9).alias("surplus")


def _drop_chained_merges(proposals: DataFrame) -> DataFrame:
    """Return the ``(home, market)`` merges whose target is not itself merged into another.

    At least one always remains. Chained merges would combine weakly related communities, so the
    rest are re-evaluated in the next pass. A merge into a smaller community is deferred while that
    community has a proposal of its own.
    """

    def exclude_targets(merges: DataFrame, outgoing: DataFrame) -> DataFrame:
        return lookup_join(
            merges, outgoing.selectExpr("home AS market"), ["market"], "left_anti"
        )

    into_smaller = exclude_targets(proposals.filter("NOT is_larger"), proposals)
    eligible = proposals.filter("is_larger").unionByName(into_smaller)
    return exclude_targets(eligible, eligible).select("home", "market")
