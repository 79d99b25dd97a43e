"""Find members that co-occur in at least two groups, such as items in baskets or buyers' merchants.

The input has distinct ``(group, member)`` rows and is read several times. All operators are exact
for groups of any size, and none enumerates all pairs in a very large group: a qualifying pair must
share a second group, so it can be found through that one.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.operators.joins import block_join, lookup_join
from cartlens.operators.ranking import ranking_order, top_k_per_group
from cartlens.sources.scratch import materialize, replace_materialized


def co_occurring_pairs(memberships: DataFrame) -> DataFrame:
    """Return ``(a, b, shared, groups_a, groups_b)`` for pairs ``a < b`` sharing two or more groups.

    Candidate pairs are generated with each member's largest group pruned. The smaller of two shared
    groups is never pruned, so no pair is missed. At most one shared group goes uncounted, the
    smaller of the two members' largest groups, and a single lookup corrects for it.
    """
    pair_counts = _count_co_occurrences(_prune_memberships(memberships), "a.id < b.id")
    return _finalize_pair_counts(pair_counts, memberships)


def top_k_similar_members(
    memberships: DataFrame, k: int, wide_above: int = 256
) -> DataFrame:
    """Return ``(a, b, shared, jaccard, rank)`` for each member's top ``k`` `co_occurring_pairs`.

    Pairs are enumerated only in groups of at most ``wide_above`` members. Members with identical
    sets of wider groups form an equivalence class. When only wide groups are shared, the Jaccard
    similarity to a class member decreases with that member's group count. Taking the ``k + 1``
    members with the fewest groups from each class as candidates therefore misses no neighbour.
    """
    pruned = _prune_memberships(memberships, wide_above)
    is_wide = F.col("group.size") > wide_above
    pair_counts = _count_co_occurrences(pruned.filter(~is_wide), "a.id < b.id")
    if not (wide_memberships := pruned.filter(is_wide)).isEmpty():
        pair_counts = _add_wide_group_co_occurrences(pair_counts, wide_memberships, k)
    pairs = _finalize_pair_counts(pair_counts, memberships).select(
        F.inline(F.array(F.struct("a", "b"), F.expr("struct(b AS a, a AS b)"))),
        "shared",
        F.expr("shared / (groups_a + groups_b - shared)").alias("jaccard"),
    )
    return top_k_per_group(pairs, ["a"], ranking_order("b", "jaccard"), k, "rank")


def co_occurrence_links(memberships: DataFrame) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as `co_occurring_pairs`.

    Two members and two shared groups form a 4-cycle, which is found from its highest-degree node.
    If that node is a member, the two members are linked directly. If it is a group, all members of
    both groups are linked to one hub: two identical baskets of n items give O(n) edges, not O(n^2).
    """
    sized = _with_size(
        _with_size(memberships, memberships, "group"), memberships, "member"
    )
    sized = materialize(sized.filter("group.size > 1 AND member.size > 1"))
    endpoints = ["corner", "opposite"]
    direct = (
        _two_hop_paths(sized, "member", "group")
        .groupBy(*endpoints)
        .count()
        .filter("count > 1")
    )
    paths = materialize(_two_hop_paths(sized, "group", "member"))
    hubs = paths.groupBy(*endpoints).agg(
        F.min("via").alias("hub"), F.count("*").alias("count")
    )
    hub_edges = lookup_join(paths, hubs.filter("count > 1"), endpoints).filter(
        "hub != via"
    )
    return (
        direct.select(*endpoints).union(hub_edges.select("hub", "via")).toDF("a", "b")
    )


def _prune_memberships(
    memberships: DataFrame, wide_above: float = math.inf
) -> DataFrame:
    """Drop singleton groups and each member's largest group, returning ``(group, member)``.

    ``member`` is a struct of its ``id``, its number of ``groups``, its ``largest`` group, and its
    ``class``: a 128-bit fingerprint of its wide groups, or null if it has none.
    """
    sized = materialize(_with_size(memberships, memberships, "group"))
    is_wide = F.col("group.size") > wide_above
    hashes = (
        F.bit_xor(F.when(is_wide, F.xxhash64(F.lit(seed), "group")))
        for seed in range(2)
    )
    member_stats = F.struct(
        F.col("member").alias("id"),
        F.count("*").alias("groups"),
        F.max("group").alias("largest"),
        F.when(F.bool_or(is_wide), F.struct(*hashes)).alias("class"),
    )
    members = (
        sized.groupBy("member")
        .agg(member_stats.alias("facts"))
        .filter("facts.groups > 1")
    )
    enriched = lookup_join(sized.filter("group.size > 1"), members, ["member"])
    pruned = enriched.filter("group != facts.largest")
    return replace_materialized(sized, pruned.selectExpr("group", "facts AS member"))


def _count_co_occurrences(memberships: DataFrame, condition: str) -> DataFrame:
    """Count shared groups for member pairs matching ``condition``, returning ``(a, b, count)``."""
    left, right = (memberships.withColumnRenamed("member", side) for side in "ab")
    return (
        block_join(left, right, ["group"], "group.size")
        .filter(condition)
        .groupBy("a", "b")
        .count()
    )


def _add_wide_group_co_occurrences(
    pair_counts: DataFrame, wide_memberships: DataFrame, k: int
) -> DataFrame:
    """Pair members with each class's top candidates, and add wide-group counts to all pairs."""
    classes = materialize(
        wide_memberships.selectExpr(
            "group.id AS group", "member.class AS member"
        ).distinct()
    )
    class_pairs = _count_co_occurrences(_with_size(classes, classes, "group"), "true")
    class_pairs = materialize(class_pairs.toDF("class_a", "class_b", "wide_count"))
    members = materialize(wide_memberships.select("member", "member.class").distinct())
    group_count_order = [F.col("member.groups"), F.col("member.id")]
    candidates = top_k_per_group(
        members, ["class"], group_count_order, k + 1, "rank"
    ).drop("rank")
    member_class_pairs = lookup_join(
        members.toDF("a", "class_a"), class_pairs, ["class_a"]
    )
    candidate_pairs = lookup_join(
        member_class_pairs, candidates.toDF("b", "class_b"), ["class_b"]
    ).filter("a.id != b.id")
    pairs = materialize(
        pair_counts.union(
            candidate_pairs.select(F.least("a", "b"), F.greatest("a", "b"), F.lit(0))
        )
        .groupBy("a", "b")
        .agg(F.max("count").alias("count"))
    )
    pairs = pairs.selectExpr("*", "a.class AS class_a", "b.class AS class_b")
    with_wide_counts = lookup_join(pairs, class_pairs, ["class_a", "class_b"], "left")
    return with_wide_counts.selectExpr(
        "a", "b", "count + zeroifnull(wide_count) AS count"
    )


def _finalize_pair_counts(pair_counts: DataFrame, memberships: DataFrame) -> DataFrame:
    """Count the one shared group that pruning may omit, and keep pairs sharing at least two."""
    candidates = pair_counts.selectExpr(
        "a.id AS id_a",
        "b.id AS id_b",
        "count",
        "a.groups AS groups_a",
        "b.groups AS groups_b",
        "least(a.largest, b.largest).id AS group",
        "IF(a.largest <= b.largest, b.id, a.id) AS member",
    )
    membership_flags = memberships.withColumn("one_more", F.lit(1))
    joined = lookup_join(
        materialize(candidates), membership_flags, ["group", "member"], "left"
    )
    shared_expr = "count + zeroifnull(one_more) AS shared"
    pairs = joined.selectExpr(
        "id_a AS a", "id_b AS b", shared_expr, "groups_a", "groups_b"
    )
    return pairs.filter("shared > 1")


def _with_size(df: DataFrame, memberships: DataFrame, column: str) -> DataFrame:
    """Replace ``column`` with ``struct(size, id)``, which sorts by size and breaks ties by ID."""
    sizes = memberships.groupBy(column).agg(F.count("*").alias("size"))
    size_struct = F.struct("size", F.col(column).alias("id"))
    return lookup_join(df, sizes, [column]).withColumn(column, size_struct).drop("size")


def _two_hop_paths(sized: DataFrame, end_col: str, via_col: str) -> DataFrame:
    """Return IDs ``(corner, opposite, via)`` of two-hop paths from their highest-degree node."""
    starts = sized.filter(f"{end_col}.size >= {via_col}.size").withColumnRenamed(
        end_col, "corner"
    )
    ends = sized.withColumnRenamed(end_col, "opposite")
    return (
        block_join(starts, ends, [via_col], size=f"{via_col}.size")
        .filter("opposite < corner")
        .selectExpr(
            "corner.id AS corner", "opposite.id AS opposite", f"{via_col}.id AS via"
        )
    )
