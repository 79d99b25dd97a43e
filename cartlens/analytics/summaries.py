"""Summary tables aggregated from the log by user, item, category and merchant."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.days import (
    format_day,
    days_before,
    is_valid_day,
    with_valid_day,
)
from cartlens.functions.predicates import (
    is_engagement,
    is_purchase,
    on_day,
    all_not_null,
)
from cartlens.schemas import SALE_DAY


def user_activity_summary(log: DataFrame) -> DataFrame:
    """Summarize each user's breadth, frequency and recency of activity across all merchants."""
    dimensions = ["seller_id", "item_id", "time_stamp"]
    # Grouping sets aggregate by (user, merchant), (user, item) and (user, day) in a single scan.
    counts = (
        log.filter(all_not_null("user_id"))
        .groupingSets(
            [("user_id", dimension) for dimension in dimensions], "user_id", *dimensions
        )
        .agg(
            (F.grouping("time_stamp") == 0).alias("by_day"),
            F.count("*").alias("actions"),
            F.count_if(is_purchase()).alias("purchases"),
        )
    )
    has_purchase = F.col("purchases") > 0
    day = F.when(is_valid_day(F.col("time_stamp")), F.col("time_stamp").try_cast("int"))
    return counts.groupBy("user_id").agg(
        F.sum(F.when(F.col("by_day"), F.col("actions"))).alias("actions"),
        F.sum(F.when(F.col("by_day"), F.col("purchases"))).alias("purchases"),
        F.count("seller_id").alias("merchants_visited"),
        F.count("item_id").alias("items_seen"),
        F.count(F.when(has_purchase, F.col("seller_id"))).alias("merchants_bought"),
        F.count(day).alias("active_days"),
        F.count(F.when(has_purchase, day)).alias("purchase_days"),
        F.lpad(F.max(F.when(has_purchase, day)).cast("string"), 4, "0").alias(
            "last_purchase_day"
        ),
    )


def item_catalog(log: DataFrame) -> DataFrame:
    """Return each item's most frequent merchant, category and brand, and flag conflicts."""
    attributes = ["seller_id", "cat_id", "brand_id"]
    value_counts = (
        log.filter(all_not_null("item_id"))
        .groupBy("item_id", *attributes)
        .count()
        .groupingSets(
            [("item_id", name) for name in attributes], "item_id", *attributes
        )
        .agg(
            (F.grouping("seller_id") == 0).alias("by_seller"),
            F.sum("count").alias("votes"),
        )
    )
    modes = (
        F.min(F.when(all_not_null(name), F.struct(-F.col("votes"), name)))[name].alias(
            name
        )
        for name in attributes
    )
    return value_counts.groupBy("item_id").agg(
        *modes,
        F.sum(F.when(F.col("by_seller"), F.col("votes"))).alias("actions"),
        (F.greatest(*map(F.count, attributes)) > 1).alias("conflicting"),
    )


def category_brand_rollup(log: DataFrame, day: str = SALE_DAY) -> DataFrame:
    """Roll up purchases and distinct buyers on ``day`` by category and brand, with subtotals.

    ``grain`` distinguishes subtotal rows from groups whose category or brand is null.
    """
    grain = (
        F.when(F.grouping("cat_id") == 1, "total")
        .when(F.grouping("brand_id") == 1, "category")
        .otherwise("brand")
    )
    return (
        log.filter(on_day(day) & is_purchase())
        .rollup("cat_id", "brand_id")
        .agg(
            grain.alias("grain"),
            F.count("*").alias("purchases"),
            F.count_distinct("user_id").alias("buyers"),
        )
        .select("grain", "cat_id", "brand_id", "purchases", "buyers")
    )


def sale_day_lift(
    log: DataFrame, day: str = SALE_DAY, base_days: int = 30
) -> DataFrame:
    """Divide each merchant's purchases on ``day`` by its daily mean for the prior ``base_days``."""
    return (
        log.filter(is_purchase() & all_not_null("seller_id"))
        .filter(F.col("time_stamp").isin(day, *days_before(day, base_days)))
        .groupBy("seller_id")
        .agg(
            F.count_if(on_day(day)).alias("sale_purchases"),
            F.count_if(~on_day(day)).alias("base_purchases"),
        )
        .withColumn(
            "lift", F.try_divide("sale_purchases", F.col("base_purchases") / base_days)
        )
    )


def merchant_rolling_activity(log: DataFrame) -> DataFrame:
    """Compute each merchant's daily engagement, with rolling 7-day actions and distinct users.

    Each visit emits a +1 delta, then a -1 after seven days or at the user's next visit, whichever
    is earlier. A running sum of the deltas gives exact distinct counts without collecting user
    sets. Each window partition holds at most one row per day of the year.
    """
    visits = (
        with_valid_day(log.filter(is_engagement() & all_not_null("seller_id")))
        .groupBy("seller_id", "user_id", "day")
        .agg(F.count("*").alias("actions"))
    )
    next_visit = F.lead("day").over(
        Window.partitionBy("seller_id", "user_id").orderBy("day")
    )
    user_delta = F.col("user_id").isNotNull().cast("long")
    visit_event = F.struct("day", "actions", user_delta.alias("change"))
    expiry_event = F.struct(
        F.col("expires").alias("day"),
        F.lit(0).alias("actions"),
        (-user_delta).alias("change"),
    )
    daily = (
        visits.withColumn("expires", F.least(F.date_add("day", 7), next_visit))
        .select("seller_id", F.inline(F.array(visit_event, expiry_event)))
        .groupBy("seller_id", "day")
        .agg(F.sum("actions").alias("actions"), F.sum("change").alias("change"))
    )
    merchant_window = Window.partitionBy("seller_id").orderBy(F.unix_date("day"))
    return daily.select(
        "seller_id",
        format_day("day").alias("time_stamp"),
        "actions",
        F.sum("actions").over(merchant_window.rangeBetween(-6, 0)).alias("actions_7d"),
        F.sum("change").over(merchant_window).alias("users_7d"),
    ).filter("actions > 0")
