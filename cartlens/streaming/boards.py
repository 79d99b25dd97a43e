"""Small live reports, rewritten in full after every micro-batch.

No watermarks are used: the log has no time of day, and late rows are always counted.
"""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType

from cartlens.analytics.audiences import known_profile_values
from cartlens.analytics.rankings import (
    DEFAULT_TOP_K,
    item_counts,
    young_merchant_counts,
)
from cartlens.functions.predicates import (
    is_engagement,
    is_purchase,
    is_young,
    on_day,
    all_not_null,
)
from cartlens.operators.ranking import (
    ranking_order,
    add_row_numbers,
    share_of_total,
    top_k,
)
from cartlens.schemas import SALE_DAY, build_schema
from cartlens.sources.buckets import bucket_by_key, prune_by_bucket
from cartlens.sources.scratch import materialize
from cartlens.sources.versioned import KeyedTable, VersionedTable
from cartlens.streaming.live_table import LiveTable, computed_once


class Leaderboard(VersionedTable):
    """A table of the top ``k`` keys by count. Counts must never decrease."""

    def __init__(self, spark: SparkSession, root: str, key: str, rank: str, k: int):
        columns = {key: LongType(), "count": LongType(), rank: IntegerType()}
        super().__init__(spark, root, build_schema(**columns))
        self.key, self.rank, self.k = key, rank, k

    def update(self, changed_totals_df: DataFrame, batch: str) -> None:
        """Commit the new top ``k``. Only ranked keys and keys whose count increased can qualify."""
        top_changed_df = top_k(changed_totals_df, self.key, self.k)
        candidates_df = self.read().drop(self.rank).unionByName(top_changed_df)
        totals_df = candidates_df.groupBy(self.key).agg(F.max("count").alias("count"))
        top_k_df = top_k(totals_df, self.key, self.k)
        self.replace(
            add_row_numbers(top_k_df, ranking_order(self.key), self.rank), batch
        )


def live_top_items(
    log_df: DataFrame, output_path: str, day: str = SALE_DAY, k: int = DEFAULT_TOP_K
) -> LiveTable:
    """Rank the day's most popular items. The streaming state holds one count per item that day."""
    leaderboard = Leaderboard(
        log_df.sparkSession, output_path, "item_id", "item_rank", k
    )
    return LiveTable(
        leaderboard, item_counts(log_df, day), "update", leaderboard.update
    )


def live_young_merchants(
    log_df: DataFrame,
    user_info_df: DataFrame,
    output_path: str,
    day: str = SALE_DAY,
    k: int = DEFAULT_TOP_K,
) -> LiveTable:
    """Rank the merchants most popular with users under 30 on the given day.

    A streaming join cannot split a skewed user key, so each micro-batch is aggregated with the
    batch query and added to running totals stored alongside the leaderboard.
    """
    spark = log_df.sparkSession
    leaderboard = Leaderboard(spark, output_path, "seller_id", "merchant_rank", k)
    totals_schema = build_schema(seller_id=LongType(), count=LongType())
    totals_table = KeyedTable(
        spark, posixpath.join(output_path, "_totals"), totals_schema, ["seller_id"]
    )
    young_users_df = materialize(
        bucket_by_key(user_info_df.filter(is_young()), "user_id")
    )

    def write_batch(actions_df: DataFrame, batch: str) -> None:
        if not totals_table.has(batch):
            profiles_df = prune_by_bucket(young_users_df, actions_df, ["user_id"])
            with computed_once(
                young_merchant_counts(actions_df, profiles_df, day)
            ) as counts_df:
                previous_df = totals_table.read(only=counts_df).withColumnRenamed(
                    "count", "before"
                )
                total = F.col("count") + F.zeroifnull("before")
                updated_df = counts_df.join(
                    previous_df, "seller_id", "left"
                ).withColumn("count", total)
                totals_table.upsert(updated_df, batch)
        leaderboard.update(totals_table.last_changes(), batch)

    engagements_df = log_df.filter(on_day(day) & is_engagement()).drop(
        "item_id", "cat_id", "brand_id"
    )
    return LiveTable(leaderboard, engagements_df, "append", write_batch)


def live_buyer_mix(
    log_df: DataFrame, user_info_df: DataFrame, output_path: str
) -> LiveTable:
    """Maintain the gender and age distribution of distinct buyers.

    Each micro-batch is deduplicated against a side table of buyers already counted.
    """
    schema = build_schema(
        dimension=StringType(), code=IntegerType(), num=LongType(), ratio=DoubleType()
    )
    table = VersionedTable(log_df.sparkSession, output_path, schema)
    genders_df, ages_df = (
        known_profile_values(user_info_df, name)
        .toDF("user_id", "code")
        .withColumn("dimension", F.lit(name))
        for name in ("gender", "age_range")
    )
    demographics_df = materialize(bucket_by_key(genders_df.union(ages_df), "user_id"))

    def write_batch(batch_df: DataFrame, batch: str) -> None:
        seen_buyers_df = table.read_side("buyers", batch_df.schema, only=batch_df)
        with table.draft(batch, is_full=True) as pending:
            unseen_buyers_df = batch_df.distinct().join(
                seen_buyers_df, "user_id", "left_anti"
            )
            new_buyers_df = table.write_side(pending, "buyers", unseen_buyers_df)
            enriched_df = prune_by_bucket(
                demographics_df, new_buyers_df, ["user_id"]
            ).join(new_buyers_df, "user_id")
            counts_df = (
                enriched_df.withColumn("num", F.lit(1))
                .unionByName(table.read(), allowMissingColumns=True)
                .groupBy("dimension", "code")
                .agg(F.sum("num").alias("num"))
                .withColumn("ratio", share_of_total("num", ["dimension"]))
            )
            counts_df.to(schema).write.parquet(pending.path, mode="append")

    purchases_df = log_df.filter(is_purchase() & all_not_null("user_id")).select(
        "user_id"
    )
    return LiveTable(table, purchases_df, "append", write_batch)
