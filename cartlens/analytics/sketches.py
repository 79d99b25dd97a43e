"""Approximate aggregations using mergeable, bounded-size sketches to avoid shuffling the log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.analytics.features import pair_activity
from cartlens.functions.days import is_valid_day, parse_day, with_valid_day
from cartlens.functions.predicates import is_engagement, is_purchase, all_not_null

# 2 ** 13 HyperLogLog registers: at most 8 KB per sketch, for a standard error of about 1.1%.
_HLL_LG_CONFIG_K = 13

# Pre-aggregate frequent-items sketches in this many groups so one task does not merge them all.
_MERGE_GROUPS = 256


def merchant_reach(log: DataFrame) -> DataFrame:
    """Estimate the distinct ``visitors`` and ``buyers`` of each merchant."""
    user_id = F.col("user_id")
    return (
        log.filter(all_not_null("seller_id"))
        .groupBy("seller_id")
        .agg(
            F.hll_sketch_estimate(_hll_sketch(user_id)).alias("visitors"),
            F.hll_sketch_estimate(_hll_sketch(F.when(is_purchase(), user_id))).alias(
                "buyers"
            ),
        )
    )


def daily_user_sketches(log: DataFrame) -> DataFrame:
    """Build an HLL user sketch per category and valid day as ``(cat_id, time_stamp, users)``."""
    return (
        log.filter(
            all_not_null("user_id", "cat_id") & is_valid_day(F.col("time_stamp"))
        )
        .groupBy("cat_id", "time_stamp")
        .agg(_hll_sketch(F.col("user_id")).alias("users"))
    )


def rolling_users(sketches: DataFrame, spans: Sequence[int] = (1, 7, 30)) -> DataFrame:
    """Estimate distinct users per category over trailing windows from `daily_user_sketches`."""
    window = Window.partitionBy("cat_id").orderBy(F.unix_date("day"))
    merged = {
        n: F.hll_union_agg("users").over(window.rangeBetween(1 - n, 0)) for n in spans
    }
    estimates = (F.hll_sketch_estimate(merged[n]).alias(f"users_{n}d") for n in spans)
    return with_valid_day(sketches).select("cat_id", "time_stamp", *estimates)


def users_between(sketches: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Estimate distinct users per category over a date range from `daily_user_sketches`."""
    return (
        with_valid_day(sketches)
        .filter(F.col("day").between(parse_day(first_day), parse_day(last_day)))
        .groupBy("cat_id")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users"))
    )


def hot_items(log: DataFrame, one_in: int = 1000) -> DataFrame:
    """Find heavy hitters with at least ``1 / one_in`` of engagements, with ``estimated_count``.

    The frequent-items sketch never undercounts, and overcounts by less than half that threshold, so
    every heavy hitter is reported and no item below half the threshold is. Per-item counts are not
    shuffled.
    """
    max_tracked = 10 * one_in
    partial_sketches = (
        log.filter(is_engagement() & all_not_null("item_id"))
        .groupBy(F.pmod(F.spark_partition_id(), F.lit(_MERGE_GROUPS)))
        .agg(
            F.expr(f"approx_top_k_accumulate(item_id, {max_tracked})").alias("sketch"),
            F.count("*").alias("actions"),
        )
    )
    # Group by a constant so empty input yields no rows; an empty sketch cannot be merged.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
        F.sum("actions").alias("actions"),
    )
    return (
        merged.select(
            "actions", F.inline(F.expr(f"approx_top_k_estimate(sketch, {2 * one_in})"))
        )
        .filter(F.col("count") * one_in >= F.col("actions"))
        .selectExpr("item AS item_id", "count AS estimated_count")
    )


def pair_quantiles(
    log: DataFrame, percents: Sequence[int] = (25, 50, 75, 90, 95, 99)
) -> DataFrame:
    """Estimate percentiles of per-pair activity as ``(measure, pct, estimate)``.

    The rank error is at most 0.01%.
    """
    measures = ["total_logs", "unique_item_ids", "browse_days"]
    quantiles = [percent / 100 for percent in percents]
    estimates = (
        F.percentile_approx(F.zeroifnull(m), quantiles, 10_000).alias(m)
        for m in measures
    )
    return (
        pair_activity(log)
        .agg(*estimates)
        .unpivot([], measures, "measure", "estimate")
        .select(
            "measure",
            F.inline(F.arrays_zip(F.lit(list(percents)).alias("pct"), "estimate")),
        )
    )


def _hll_sketch(user_id: Column) -> Column:
    return F.hll_sketch_agg(user_id, _HLL_LG_CONFIG_K)
