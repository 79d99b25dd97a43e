"""Set similarity join to find accounts with near-identical purchases, a sign of fake orders.

Two accounts are compared only if they share a *signature*: a blocking key made of two of their
rarer items. Sharing a bestseller alone therefore never creates a candidate pair. There are no false
negatives:

* Prefix filtering: similar sets share many items. With items sorted by ascending frequency, their
  first c + 1 shared items therefore lie within a known prefix of each set.
* Pigeonhole principle: if items are hashed into c partitions (the ``colour`` column), two of those
  c + 1 fall in the same partition.

An account's signatures are the item pairs in its prefix that share a partition. The number of
partitions grows with the set size, which limits the signatures to a few per item. Signatures shared
by many accounts are extended with a third item before candidate pairs are generated.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.analytics.baskets import distinct_purchases
from cartlens.operators.graphs import find_component_representatives
from cartlens.operators.joins import block_join, lookup_join
from cartlens.operators.ordering import running_totals
from cartlens.sources.scratch import materialize, release, replace_materialized

# A pivot pass is worth its cost once the mean number of comparisons per signature row exceeds this.
_LARGE_BUCKET_THRESHOLD = 16


def similar_shoppers(
    log: DataFrame, threshold: float = 0.5, min_items: int = 5
) -> DataFrame:
    """Find all account pairs whose item sets have a Jaccard similarity of at least ``threshold``.

    Only accounts with at least ``min_items`` distinct purchased items are considered.
    Returns ``(user_a, user_b, shared_items, jaccard)`` with ``user_a < user_b``.
    """
    item_sets = _ItemSets(log, threshold, min_items)
    accounts = item_sets.accounts
    matches = item_sets.similar(
        item_sets.candidates(_filter_shared_signatures(item_sets.signatures))
    )
    for join_key, group_col in ("user_id", "twins"), ("other_id", "other"):
        matches = lookup_join(
            matches, accounts.drop("size").toDF(join_key, group_col), [join_key]
        )
    duplicate_groups = accounts.filter("user_id = twins.first AND twins.count > 1")
    pairs = matches.select("twins", "other", "shared_items", "jaccard").unionByName(
        duplicate_groups.selectExpr(
            "twins", "twins AS other", "size AS shared_items", "1D AS jaccard"
        )
    )
    for group_col, member_col in ("twins", "one_id"), ("other", "other_id"):
        members = accounts.select("twins", "user_id").toDF(group_col, member_col)
        pairs = block_join(pairs, members, [group_col], size=f"{group_col}.count")
    return pairs.filter("twins != other OR one_id < other_id").select(
        F.least("one_id", "other_id").alias("user_a"),
        F.greatest("one_id", "other_id").alias("user_b"),
        "shared_items",
        "jaccard",
    )


def lookalike_edges(
    log: DataFrame, threshold: float = 0.5, min_items: int = 5
) -> DataFrame:
    """Return sparse edges ``(a, b)`` with the same connected components as `similar_shoppers`.

    If signature buckets are large, each account is first compared with one pivot per signature.
    After that, only accounts in different components (``ring``) need to be compared. This repeats
    with new pivots as long as each pass halves the remaining comparisons.
    """
    item_sets = _ItemSets(log, threshold, min_items)
    signatures = item_sets.signatures
    edges = signatures.selectExpr("user_id AS a", "ring AS b").limit(0)
    prev_comparisons = math.inf
    shared_signatures = _filter_shared_signatures(signatures)
    while True:
        num_rows, num_comparisons = shared_signatures.agg(
            F.count("*"), F.zeroifnull(F.sum("strays"))
        ).first()
        if (
            not _LARGE_BUCKET_THRESHOLD * num_rows
            < num_comparisons
            < prev_comparisons / 2
        ):
            break
        pivot_expr = F.expr(
            "min(struct(size AS other_size, user_id AS other_id)) AS pivot"
        )
        pivots = (
            shared_signatures.groupBy("signature")
            .agg(pivot_expr)
            .select("signature", "pivot.*")
        )
        pivot_pairs = lookup_join(shared_signatures, pivots, ["signature"]).filter(
            "user_id != other_id"
        )
        edges = edges.union(
            item_sets.similar(pivot_pairs).select("user_id", "other_id")
        )
        components = find_component_representatives(edges).withColumnRenamed(
            "node", "user_id"
        )
        relabelled = lookup_join(pivot_pairs, components, ["user_id"], "left")
        relabelled = relabelled.withColumn("ring", F.coalesce("leader", "user_id"))
        prev_signatures = shared_signatures
        shared_signatures = _filter_shared_signatures(
            relabelled.select(*signatures.columns)
        )
        release(prev_signatures)
        prev_comparisons = num_comparisons
    remaining_matches = item_sets.similar(item_sets.candidates(shared_signatures))
    duplicate_account_edges = item_sets.accounts.filter(
        "user_id != twins.first"
    ).select("twins.first", "user_id")
    return edges.union(remaining_matches.select("user_id", "other_id")).union(
        duplicate_account_edges
    )


class _ItemSets:
    """Deduplicated account item sets, each keyed by the lowest ``user_id`` with that set."""

    def __init__(self, log: DataFrame, threshold: float, min_items: int):
        self._threshold = exact_threshold = Fraction(threshold).limit_denominator(10**6)
        if (
            not 0 < exact_threshold <= 1
            or min_items * 2 * exact_threshold <= 1 + exact_threshold
        ):
            raise ValueError(
                "threshold and min_items must call for at least two shared items"
            )
        user_items = distinct_purchases(log, "item_id")
        self.accounts = _group_identical_accounts(user_items, min_items)
        representatives = self.accounts.filter("user_id = twins.first").drop("twins")
        popularity = user_items.groupBy("item_id").agg(F.count("*").alias("buyers"))
        items = lookup_join(
            lookup_join(user_items, representatives, ["user_id"]),
            popularity,
            ["item_id"],
        )
        ranked = running_totals(
            items, ["buyers", "item_id"], {"position": F.lit(1)}, ["user_id"]
        )
        self._items = replace_materialized(
            user_items, ranked.filter("buyers > 1").drop("buyers")
        )
        self.signatures = _build_signatures(self._items, exact_threshold).withColumn(
            "ring", F.col("user_id")
        )

    def candidates(self, shared_signatures: DataFrame) -> DataFrame:
        """Generate candidate pairs that share a signature but not a component (``ring``).

        Each row includes ``(user_id, size, other_id, other_size)``.
        """
        signatures = _filter_shared_signatures(self._lengthened(shared_signatures))
        # Accounts in a bucket's largest component are paired only with accounts outside it.
        in_main_component = F.col("ring") == F.col("main_ring")
        sides = F.when(in_main_component, F.lit([False])).otherwise(
            F.lit([False, True])
        )
        row_count_expr = (
            "IF(main_side, smaller_in_main, smaller - smaller_in_main) AS rows"
        )
        larger = signatures.withColumn("main_side", F.explode(sides)).selectExpr(
            "signature",
            "main_side",
            row_count_expr,
            "user_id other_id",
            "size other_size",
            "ring other_ring",
        )
        smaller = signatures.filter("as_smaller").withColumn(
            "main_side", in_main_component
        )
        smaller = smaller.selectExpr(
            "signature", "main_side", row_count_expr, "user_id", "size", "ring"
        )
        join_keys = ["signature", "main_side", "rows"]
        return (
            block_join(larger.filter("rows > 0"), smaller, join_keys, size="rows")
            .filter("ring != other_ring AND (size, user_id) < (other_size, other_id)")
            .filter(
                F.col("size") >= _ceil_fraction(self._threshold, F.col("other_size"))
            )
        )

    def similar(self, candidates: DataFrame) -> DataFrame:
        """Return distinct pairs that meet the threshold, with ``shared_items`` and ``jaccard``."""
        pair_cols = ["user_id", "size", "other_id", "other_size"]
        candidates = materialize(candidates.select(*pair_cols).distinct())
        user_items = block_join(
            candidates, self._items.drop("position"), ["user_id", "size"], "size"
        )
        other_items = self._items.selectExpr("user_id AS other_id", "item_id")
        return replace_materialized(
            candidates,
            lookup_join(user_items, other_items, ["other_id", "item_id"])
            .groupBy(*pair_cols)
            .agg(F.count("*").alias("shared_items"))
            .withColumn(
                "jaccard", F.expr("shared_items / (size + other_size - shared_items)")
            )
            .filter(F.col("jaccard") >= float(self._threshold)),
        )

    def _lengthened(self, signatures: DataFrame) -> DataFrame:
        """Extend signatures with a third item where that produces fewer rows than pairing would.

        If two sets must share n items, their first three shared items lie in the prefix that
        excludes each set's last n - 3. Both prefixes therefore contain at least one shared item
        besides the two in the signature.
        """
        size, threshold = F.col("size"), self._threshold
        can_extend = _min_overlap_with_larger(F.col("smallest"), threshold) > 2
        should_extend = can_extend & (F.col("smaller") > F.col("mean_size") / 4)
        min_overlap = F.when(
            F.col("as_smaller"), _min_overlap_with_larger(size, threshold)
        )
        max_overlap = size - F.col("position") + 3
        prefix_items = self._items.filter(
            max_overlap >= _ceil_fraction(threshold, size)
        )
        extended = block_join(
            signatures.filter(should_extend), prefix_items, ["user_id", "size"], "size"
        )
        extended = extended.filter(
            ~F.array_contains("items", F.col("item_id"))
        ).withColumns(
            {
                "signature": F.xxhash64(
                    F.sort_array(F.array_append("items", F.col("item_id")))
                ),
                "as_smaller": F.coalesce(max_overlap >= min_overlap, F.lit(False)),
            }
        )
        extended = extended.groupBy("signature", "user_id", "size", "ring").agg(
            F.bool_or("as_smaller").alias("as_smaller")
        )
        return materialize(
            extended.union(signatures.filter(~should_extend).select(*extended.columns))
        )


def _group_identical_accounts(user_items: DataFrame, min_items: int) -> DataFrame:
    """Group accounts with identical item sets, so that each set is compared only once.

    Sets are matched by size and a 128-bit fingerprint. Returns ``(user_id, size, twins)``, where
    ``twins`` is ``struct(first, count)``: the group's lowest ``user_id`` and its account count.
    """
    fingerprint_cols = ["size", "low_bits", "high_bits"]
    hash_exprs = (
        F.bit_xor(F.xxhash64(F.lit(name), "item_id")).alias(name)
        for name in fingerprint_cols[1:]
    )
    fingerprints = user_items.groupBy("user_id").agg(
        F.count("*").alias("size"), *hash_exprs
    )
    fingerprints = materialize(fingerprints.filter(F.col("size") >= min_items))
    group_summary = F.struct(
        F.min("user_id").alias("first"), F.count("*").alias("count")
    ).alias("twins")
    accounts = lookup_join(
        fingerprints,
        fingerprints.groupBy(*fingerprint_cols).agg(group_summary),
        fingerprint_cols,
    )
    return materialize(accounts.select("user_id", "size", "twins"))


def _build_signatures(ranked_items: DataFrame, threshold: Fraction) -> DataFrame:
    """Build ``(user_id, size, signature, items, as_smaller)`` from items ranked rarest first.

    A pair of sets uses the partition level of the smaller one, so each set emits signatures at the
    level of every smaller set it could match. ``as_smaller`` flags the subset of signatures it
    needs when it is itself the smaller set.
    """
    size = F.col("size")
    num_partitions = F.col("colours")
    min_match_size = _ceil_fraction(threshold, size)
    levels = F.sequence(
        _partition_level(min_match_size, threshold), _partition_level(size, threshold)
    )
    suffix_length = size - F.col("position")
    as_smaller = (F.col("level") == _partition_level(size, threshold)) & (
        suffix_length
        >= _min_overlap_with_larger(size, threshold) - (num_partitions + 1)
    )
    prefix = materialize(
        ranked_items.withColumn("level", F.explode(levels))
        .withColumn("colours", F.pow(2, "level").cast("long"))
        .filter(suffix_length >= min_match_size - (num_partitions + 1))
        .withColumns(
            {
                "colour": F.pmod(F.xxhash64("item_id"), num_partitions),
                "as_smaller": as_smaller,
            }
        )
        .select(
            "user_id", "size", "level", "colour", "position", "item_id", "as_smaller"
        )
    )
    join_keys = ["user_id", "level", "colour"]
    rarer_items = prefix.select(
        *join_keys, F.struct("position", "item_id").alias("rarer")
    )
    item_pair = F.array("rarer.item_id", "item_id")
    signature = F.xxhash64("level", item_pair).alias("signature")
    return replace_materialized(
        prefix,
        prefix.join(rarer_items, join_keys)
        .filter("rarer.position < position")
        .select("user_id", "size", signature, item_pair.alias("items"), "as_smaller"),
    )


def _filter_shared_signatures(signatures: DataFrame) -> DataFrame:
    """Keep rows whose signature spans multiple components, and add per-bucket statistics."""
    component_stats = signatures.groupBy("signature", "ring").agg(
        F.count("*").alias("signers"),
        F.count_if("as_smaller").alias("smaller"),
        F.min("size").alias("smallest"),
        F.sum("size").alias("sizes"),
    )
    main_component = F.max(F.struct("signers", "ring", "smaller"))
    buckets = component_stats.groupBy("signature").agg(
        main_component["ring"].alias("main_ring"),
        main_component["smaller"].alias("smaller_in_main"),
        (F.sum("signers") - F.max("signers")).alias("strays"),
        F.sum("smaller").alias("smaller"),
        F.min("smallest").alias("smallest"),
        (F.sum("sizes") / F.sum("signers")).alias("mean_size"),
    )
    candidate_buckets = buckets.filter("strays > 0 AND smaller > 0")
    return materialize(lookup_join(signatures, candidate_buckets, ["signature"]))


def _ceil_fraction(fraction: Fraction, size: Column) -> Column:
    return F.ceil(size * fraction.numerator / fraction.denominator)


def _min_overlap_with_larger(size: Column, threshold: Fraction) -> Column:
    """Return the minimum overlap a set needs to match another of equal or greater size."""
    return _ceil_fraction(2 * threshold / (1 + threshold), size)


def _partition_level(size: Column, threshold: Fraction) -> Column:
    """Return the partition level for a set of the given size.

    A set uses ``2 ** level`` hash partitions: one per four to eight items of required overlap.
    """
    return F.floor(
        F.log2(F.greatest(_min_overlap_with_larger(size, threshold) / 4, F.lit(1)))
    )
