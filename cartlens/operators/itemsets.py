"""Level-wise frequent itemset mining, extending itemsets by one member at a time.

FP-growth keeps all groups containing a member in one task's tree, which grows with the data. Here
identical groups are merged up front, and only pre-aggregated itemset counts are shuffled afterwards.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.operators.joins import lookup_join
from cartlens.sources.scratch import materialize, replace_materialized


def find_frequent_itemsets(memberships: DataFrame, min_support_count: int) -> DataFrame:
    """Return ``(members, count)`` for every itemset in at least ``min_support_count`` groups.

    The input has distinct ``(group, member)`` rows and is read twice. Infrequent members are
    dropped before a group is collected, so its array has at most (input rows /
    ``min_support_count``) entries. Only frequent itemsets are extended, and only with more frequent
    members, of which there are few.
    """
    is_frequent = F.col("count") >= min_support_count
    frequent_members = materialize(
        memberships.groupBy("member").count().filter(is_frequent)
    )
    members_by_support = F.sort_array(F.collect_list(F.struct("count", "member")))[
        "member"
    ]
    groups = materialize(
        lookup_join(memberships, frequent_members, ["member"])
        .groupBy("group")
        .agg(members_by_support.alias("rest"))
        .groupBy("rest")
        .agg(F.count("*").alias("copies"))
        .withColumn("members", F.slice("rest", 1, 0))
    )
    levels = [frequent_members.select(F.array("member").alias("members"), "count")]
    prefixes = replace_materialized(
        groups, _merge_duplicate_rows(_extend_itemsets(groups))
    )
    while True:
        candidates = _extend_itemsets(prefixes)
        support_counts = candidates.groupBy("members").agg(
            F.sum("copies").alias("count")
        )
        frequent = materialize(support_counts.filter(is_frequent))
        if frequent.isEmpty():
            return reduce(DataFrame.union, levels).withColumn(
                "members", F.sort_array("members")
            )
        levels.append(frequent)
        extendable = lookup_join(
            candidates.filter(F.size("rest") > 0), frequent, ["members"], "left_semi"
        )
        prefixes = replace_materialized(prefixes, _merge_duplicate_rows(extendable))


def _merge_duplicate_rows(prefixes: DataFrame) -> DataFrame:
    """Merge duplicate rows. The shuffle also distributes a wide group's itemsets across tasks."""
    return prefixes.groupBy("members", "rest").agg(F.sum("copies").alias("copies"))


def _extend_itemsets(prefixes: DataFrame) -> DataFrame:
    """Extend each itemset by one member, emitting a row for each remaining member in ``rest``."""
    return prefixes.select("*", F.posexplode("rest")).select(
        F.array_append("members", F.col("col")).alias("members"),
        F.slice("rest", F.col("pos") + 2, F.size("rest")).alias("rest"),
        "copies",
    )
