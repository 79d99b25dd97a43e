"""New buyer, repeat purchase and retention metrics. Only rows with a valid day are used.

Collected sets and window partitions hold days or months, so their size is bounded by the calendar.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.analytics.audiences import with_merchant_id
from cartlens.analytics.features import pair_actions, pair_activity
from cartlens.functions.days import format_day, is_valid_day, parse_day, with_valid_day
from cartlens.functions.predicates import is_purchase, on_day, all_not_null
from cartlens.operators.joins import lookup_join
from cartlens.schemas import PAIR, SALE_DAY
from cartlens.sources.scratch import materialize


def sale_day_new_buyers(log: DataFrame, day: str = SALE_DAY) -> DataFrame:
    """Return the prediction candidates: user-merchant pairs whose first purchase is on ``day``."""
    sale_purchases = pair_actions(log.filter(on_day(day) & is_purchase()))
    buyers = materialize(
        sale_purchases.groupBy(*PAIR).agg(F.count("*").alias("purchases"))
    )
    prior_log = with_valid_day(log.filter(F.col("time_stamp") < day))
    history = (
        pair_actions(prior_log, buyers)
        .groupBy(*PAIR)
        .agg(
            F.min("day").alias("first_seen"),
            F.bool_or(is_purchase()).alias("bought_here"),
        )
    )
    prior_buyers = (
        pair_actions(prior_log.filter(is_purchase())).select("user_id").distinct()
    )
    return (
        lookup_join(
            buyers,
            prior_buyers.withColumn("bought_before", F.lit(True)),
            ["user_id"],
            "left",
        )
        .join(history, list(PAIR), "left")
        .filter("bought_here IS NOT TRUE")
        .select(
            *PAIR,
            "purchases",
            format_day(F.coalesce("first_seen", F.lit(parse_day(day)))).alias(
                "first_seen_day"
            ),
            F.col("bought_before").isNull().alias("new_to_marketplace"),
        )
    )


def new_buyer_repeat_rate(
    log: DataFrame, cutoff: str = "0814", horizon: int = 90
) -> DataFrame:
    """Compute each merchant's ``horizon``-day repeat rate for buyers acquired up to ``cutoff``.

    Choose the cutoff so that the horizon ends within the log, or the rate will be underestimated.
    """
    first_day = F.get("days", 0)
    second_day = F.get("days", 1)
    return (
        _purchase_days(log)
        .filter(first_day <= parse_day(cutoff))
        .groupBy("seller_id")
        .agg(
            F.count("*").alias("new_buyers"),
            F.count_if(F.datediff(second_day, first_day) <= horizon).alias("repeaters"),
        )
        .withColumn("repeat_rate", F.col("repeaters") / F.col("new_buyers"))
    )


def past_new_buyers(
    log: DataFrame, cutoff: str = "0814", horizon: int = 90
) -> DataFrame:
    """Return the buyers of `new_buyer_repeat_rate` as labelled pairs for backtesting.

    To prevent label leakage, the eight activity features only use events up to and including the
    day of the first purchase.
    """
    is_repeat_buyer = F.datediff(F.get("days", 1), F.get("days", 0)) <= horizon
    buyers = materialize(
        _purchase_days(log)
        .withColumn("first_purchase_day", format_day(F.get("days", 0)))
        .withColumn("label", F.when(is_repeat_buyer, 1).otherwise(0))
        .filter(F.get("days", 0) <= parse_day(cutoff))
        .drop("days")
    )
    history = log.filter(
        (F.col("time_stamp") <= cutoff) & is_valid_day(F.col("time_stamp"))
    )
    as_of_log = lookup_join(
        history.drop("brand_id"), buyers, ["user_id", "seller_id"]
    ).filter("time_stamp <= first_purchase_day")
    return with_merchant_id(buyers).join(
        pair_activity(materialize(as_of_log)), list(PAIR)
    )


def repurchase_intervals(log: DataFrame) -> DataFrame:
    """Compute repeat buyers and the mean, median and p90 days between purchases per merchant."""
    gap = F.datediff("day", F.get("days", F.col("position") - 1))
    histogram = (
        _purchase_days(log)
        .select("seller_id", "days", F.posexplode("days").alias("position", "day"))
        .groupBy("seller_id", gap.alias("gap"))
        .agg(
            F.count_if(F.col("position") == 0).alias("buyers"),
            F.count_if(F.col("position") == 1).alias("repeat_buyers"),
            F.count_if(F.col("position") > 0).alias("n_gaps"),
        )
    )
    merchant_window = Window.partitionBy("seller_id")
    cumulative = histogram.select(
        "*",
        F.sum("n_gaps").over(merchant_window.orderBy("gap")).alias("no_larger"),
        F.sum("n_gaps").over(merchant_window).alias("all_gaps"),
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(
                100 * F.col("no_larger") >= percent * F.col("all_gaps"), F.col("gap")
            )
        )

    return cumulative.groupBy("seller_id").agg(
        *(F.sum(name).alias(name) for name in ("buyers", "repeat_buyers", "n_gaps")),
        F.try_divide(F.sum(F.col("gap") * F.col("n_gaps")), F.sum("n_gaps")).alias(
            "mean_gap"
        ),
        percentile(50).alias("median_gap"),
        percentile(90).alias("p90_gap"),
    )


def buyer_retention_cohorts(log: DataFrame) -> DataFrame:
    """Compute monthly buyer retention, with cohorts defined by month of first purchase."""
    cohort_size = F.max("buyers").over(Window.partitionBy("cohort_month"))
    return (
        with_valid_day(log.filter(is_purchase() & all_not_null("user_id")))
        .groupBy("user_id")
        .agg(F.collect_set(F.month("day")).alias("months"))
        .select(
            F.array_min("months").alias("cohort_month"),
            F.explode("months").alias("month"),
        )
        .groupBy(
            "cohort_month",
            (F.col("month") - F.col("cohort_month")).alias("months_later"),
        )
        .agg(F.count("*").alias("buyers"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", F.col("buyers") / F.col("cohort_size"))
    )


def _purchase_days(log: DataFrame) -> DataFrame:
    """Collect the sorted distinct purchase dates of each user-merchant pair into ``days``."""
    return (
        with_valid_day(log.filter(is_purchase() & all_not_null("user_id", "seller_id")))
        .groupBy("seller_id", "user_id")
        .agg(F.sort_array(F.collect_set("day")).alias("days"))
    )
