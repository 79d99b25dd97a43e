"""Purchase and buyer breakdowns by gender and age band.

A ``dimension`` is ``'gender'`` or ``'age_range'``. The log is aggregated to one row per user before
it is joined to the profiles, so very active accounts do not cause join skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.analytics.audiences import known_profile_values, profile_row_counts
from cartlens.analytics.baskets import distinct_purchases
from cartlens.functions.predicates import is_known, is_purchase, on_day, all_not_null
from cartlens.operators.joins import lookup_join
from cartlens.operators.ranking import count_by_key, share_of_total
from cartlens.schemas import SALE_DAY


def register_views(log: DataFrame, info: DataFrame) -> None:
    """Register the log and the profiles as the temporary views ``Tlog`` and ``Tinfo``."""
    log.createOrReplaceTempView("Tlog")
    info.createOrReplaceTempView("Tinfo")


def purchase_share(
    log: DataFrame, info: DataFrame, dimension: str, day: str = SALE_DAY
) -> DataFrame:
    """Return ``(dimension, count, ratio)`` for the purchases on ``day``.

    Each purchase counts once per profile row with a known ``dimension`` value.
    """
    purchase_counts = count_by_key(log.filter(on_day(day) & is_purchase()), "user_id")
    weights = profile_row_counts(info.filter(is_known(dimension)), [dimension])
    return (
        purchase_counts.join(weights, "user_id")
        .groupBy(dimension)
        .agg(F.sum(F.col("count") * F.col("weight")).alias("count"))
        .withColumn("ratio", share_of_total("count"))
        .orderBy(dimension)
    )


def distinct_buyers(log: DataFrame, info: DataFrame, dimension: str) -> DataFrame:
    """Return one ``(user_id, dimension)`` row per buyer and known ``dimension`` value."""
    buyers = (
        log.filter(is_purchase() & all_not_null("user_id")).select("user_id").distinct()
    )
    return buyers.join(known_profile_values(info, dimension), "user_id")


def buyer_share(log: DataFrame, info: DataFrame, dimension: str) -> DataFrame:
    """Return ``(dimension, num, ratio)``, counting distinct buyers over the whole log."""
    return (
        distinct_buyers(log, info, dimension)
        .groupBy(dimension)
        .agg(F.count("*").alias("num"))
        .withColumn("ratio", share_of_total("num"))
        .orderBy(dimension)
    )


def purchase_demographic_cube(
    log: DataFrame, info: DataFrame, day: str = SALE_DAY
) -> DataFrame:
    """Aggregate the purchases and buyers on ``day`` into an age-by-gender cube.

    Missing values are labelled ``'unknown'`` and subtotals ``'all'``.
    """
    group_cols = ["age_group", "gender_group"]
    labels = [
        _group_label("age_range").alias(group_cols[0]),
        _group_label("gender").alias(group_cols[1]),
    ]
    purchase_counts = log.filter(on_day(day) & is_purchase()).groupBy("user_id").count()
    cube = (
        purchase_counts.join(profile_row_counts(info, labels), "user_id", "left")
        .fillna({"age_group": "unknown", "gender_group": "unknown", "weight": 1})
        .cube(*group_cols)
        .agg(
            F.sum(F.col("count") * F.col("weight")).alias("purchases"),
            F.count_distinct("user_id").alias("buyers"),
        )
        .fillna("all", group_cols)
    )
    # An unpartitioned window is safe on at most 40 cells. The largest cell is the grand total.
    grand_total = F.max("purchases").over(Window.partitionBy())
    return cube.withColumn("ratio", F.col("purchases") / grand_total)


def merchant_age_mix(log: DataFrame, info: DataFrame) -> DataFrame:
    """Count each merchant's distinct buyers by age band.

    An ``affinity`` of 1 means the band's share matches its marketplace-wide share.
    """
    buyers = distinct_purchases(log, "seller_id")
    age_bands = known_profile_values(info, "age_range")
    age_mix = (
        lookup_join(buyers, age_bands, ["user_id"])
        .groupBy("seller_id", "age_range")
        .agg(F.count("*").alias("num"))
        .withColumn("ratio", share_of_total("num", by=["seller_id"]))
    )
    all_buyers = buyers.select("user_id").distinct().join(age_bands, "user_id")
    band_counts = count_by_key(all_buyers, "age_range")
    baseline = F.broadcast(
        band_counts.select("age_range", share_of_total("count").alias("usual"))
    )
    affinity = F.col("ratio") / F.col("usual")
    return age_mix.join(baseline, "age_range").select(
        *age_mix.columns, affinity.alias("affinity")
    )


def _group_label(dimension: str) -> Column:
    return F.when(is_known(dimension), F.col(dimension).cast("string"))
