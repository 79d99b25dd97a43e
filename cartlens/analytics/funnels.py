"""Conversion funnels and last-touch attribution. Only rows with a valid day are used.

Collected arrays and window partitions hold one entry per day, so the date range bounds their size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.days import format_day, parse_day, with_valid_day
from cartlens.functions.predicates import is_action, is_purchase, on_day, all_not_null
from cartlens.schemas import CART, CLICK, FAVOURITE, PURCHASE, SALE_DAY

# Attribution tie-breaker for touches on the same day, from lowest to highest priority.
_TOUCH_PRIORITY = [CLICK, FAVOURITE, CART]


def merchant_funnel(log: DataFrame) -> DataFrame:
    """Count the users per merchant who clicked, then carted or favourited, then bought.

    The log has no time of day, so steps on the same day count as in order.
    """
    save_day = F.when(is_action(CART, FAVOURITE), F.col("day")).alias("save_day")
    # collect_list is slow, so pre-aggregate to reduce its input.
    visitors = (
        with_valid_day(log.filter(all_not_null("user_id", "seller_id")))
        .groupBy("seller_id", "user_id", save_day)
        .agg(
            F.min(F.when(is_action(CLICK), F.col("day"))).alias("first_click"),
            F.max(F.when(is_purchase(), F.col("day"))).alias("last_purchase"),
        )
        .groupBy("seller_id", "user_id")
        .agg(
            F.min("first_click").alias("first_click"),
            F.collect_list("save_day").alias("save_days"),
            F.max("last_purchase").alias("last_purchase"),
        )
    )
    first_save = F.array_min(
        F.filter("save_days", lambda day: day >= F.col("first_click"))
    )
    return (
        visitors.filter(all_not_null("first_click"))
        .withColumn("first_save", first_save)
        .groupBy("seller_id")
        .agg(
            F.count("*").alias("clicked"),
            F.count("first_save").alias("saved"),
            F.count_if(F.col("last_purchase") >= F.col("first_save")).alias("bought"),
        )
        .withColumn("conversion", F.col("bought") / F.col("clicked"))
    )


def presale_intent_conversion(log: DataFrame, day: str = SALE_DAY) -> DataFrame:
    """Compute the conversion rate on ``day`` of earlier carts and favourites, by lead time."""
    is_presale_save = is_action(CART, FAVOURITE) & (F.col("time_stamp") < day)
    is_relevant = all_not_null("user_id", "item_id") & (
        is_presale_save | (is_purchase() & on_day(day))
    )
    latest_saves = (
        F.struct(
            F.lit(code).alias("action_type"),
            F.max(F.when(is_action(code), F.col("day"))).alias("saved_on"),
        )
        for code in (CART, FAVOURITE)
    )
    return (
        with_valid_day(log.filter(is_relevant))
        .groupBy("user_id", "item_id")
        .agg(
            F.array(*latest_saves).alias("saves"),
            F.bool_or(is_purchase()).alias("bought"),
        )
        .select(F.inline("saves"), "bought")
        .filter(all_not_null("saved_on"))
        .groupBy(
            "action_type",
            F.datediff(F.lit(parse_day(day)), "saved_on").alias("lead_days"),
        )
        .agg(F.count("*").alias("intents"), F.count_if("bought").alias("converted"))
        .withColumn("conversion", F.col("converted") / F.col("intents"))
    )


def purchase_last_touch(log: DataFrame) -> DataFrame:
    """Attribute each purchase to the user's latest click, cart or favourite of the item.

    Only touches on days before the purchase are considered.
    """
    touch_priority = F.lit(_TOUCH_PRIORITY)
    is_relevant = all_not_null("user_id", "item_id") & is_action(
        PURCHASE, *_TOUCH_PRIORITY
    )
    daily_activity = (
        with_valid_day(log.filter(is_relevant))
        .groupBy("user_id", "item_id", "day")
        .agg(
            F.bool_or(is_purchase()).alias("bought"),
            F.max(F.array_position(touch_priority, F.col("action_type")))
            .cast("int")
            .alias("strength"),
        )
    )
    lookback_window = (
        Window.partitionBy("user_id", "item_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    touch = F.when(F.col("strength") > 0, F.struct("day", "strength"))
    return (
        daily_activity.withColumn(
            "touch", F.last(touch, ignorenulls=True).over(lookback_window)
        )
        .filter("bought")
        .select(
            "user_id",
            "item_id",
            format_day("day").alias("purchase_day"),
            format_day("touch.day").alias("touch_day"),
            F.get(touch_priority, F.col("touch.strength") - 1).alias("touch_action"),
            F.datediff("day", "touch.day").alias("days_between"),
        )
    )
