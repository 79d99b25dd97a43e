"""Demographic and activity features for user-merchant pairs."""

import datetime
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens import schemas
from cartlens.analytics.audiences import one_profile_per_user, with_merchant_id
from cartlens.functions.days import parse_day, with_valid_day
from cartlens.functions.predicates import is_action, all_not_null
from cartlens.functions.profiles import UNKNOWN_CODES
from cartlens.operators.distinct import count_distinct_by
from cartlens.operators.joins import is_broadcastable, lookup_join, prefilter
from cartlens.operators.ordering import forward_fill
from cartlens.schemas import ACTIVITY_FEATURES, FEATURES, PAIR, SALE_DAY
from cartlens.sources.scratch import materialize

FillStrategy = Literal["forward", "none"]

# Maps each distinct-count feature to its source column in the log.
DISTINCT_COUNTS = {
    "unique_item_ids": "item_id",
    "categories": "cat_id",
    "browse_days": "time_stamp",
}

# Maps each action-count feature to its action type.
ACTION_COUNTS = {
    "one_clicks": schemas.CLICK,
    "shopping_carts": schemas.CART,
    "purchase_times": schemas.PURCHASE,
    "favourite_times": schemas.FAVOURITE,
}


def pair_actions(log: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Return the actions with a non-null ``user_id`` and ``merchant_id``.

    If ``pairs`` is given, actions of other pairs are filtered out, but only when that is cheap.
    """
    actions = with_merchant_id(log).filter(all_not_null(*PAIR))
    return actions if pairs is None else prefilter(actions, pairs, PAIR)


def activity_count_exprs() -> dict[str, Column]:
    """Return aggregate expressions for the five activity features that are additive across batches.

    Only rows with an ``item_id`` are counted. An action type that never occurs counts 0, but the
    four action counts are null if every ``action_type`` is null.
    """
    has_item = F.col("item_id").isNotNull().cast("int")
    action_count_exprs = {
        name: F.sum(is_action(code).cast("int") * has_item)
        for name, code in ACTION_COUNTS.items()
    }
    return {"total_logs": F.count("item_id"), **action_count_exprs}


def pair_activity(log: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Compute the eight activity features for every pair in the log, or at least for ``pairs``.

    Distinct counts of 0 are returned as null.
    """
    actions = pair_actions(log, pairs).drop("brand_id")
    if pairs is not None and not is_broadcastable(actions):
        # The counts scan a large input more than once, so materialize this subset of the log.
        actions = materialize(actions)
    return (
        count_distinct_by(actions, PAIR, DISTINCT_COUNTS, activity_count_exprs())
        .withColumns({name: F.nullifzero(name) for name in DISTINCT_COUNTS})
        .select(*PAIR, *ACTIVITY_FEATURES)
    )


def attach_profiles(pairs: DataFrame, info: DataFrame) -> DataFrame:
    """Add ``age_range`` and ``gender`` to each row, null if unknown. The row count is preserved."""
    return lookup_join(pairs, one_profile_per_user(info), ["user_id"], "left")


def attach_activity(pairs: DataFrame, log: DataFrame) -> DataFrame:
    """Add the eight activity features to each row, all null for a pair without actions."""
    return lookup_join(pairs, pair_activity(log, pairs), PAIR, "left")


def attach_action_count(pairs: DataFrame, log: DataFrame, output_col: str) -> DataFrame:
    """Add each pair's log row count as ``output_col``, 0 if it has none."""
    counts = pair_actions(log, pairs).groupBy(*PAIR).agg(F.count("*").alias(output_col))
    return lookup_join(pairs, counts, PAIR, "left").fillna(0, [output_col])


def pair_features(
    pairs: DataFrame, log: DataFrame, info: DataFrame, fill: FillStrategy = "none"
) -> DataFrame:
    """Add the ten features to each row of ``pairs`` as doubles. Missing features are null.

    With ``fill='forward'``, nulls are forward-filled in ``row_id`` order, even across users.
    """
    if fill not in get_args(FillStrategy):
        raise ValueError(f"fill must be one of {get_args(FillStrategy)}, not {fill!r}")
    features = look_up_features(
        pairs, pair_activity(log, pairs), one_profile_per_user(info)
    )
    return forward_fill(features, FEATURES, "row_id") if fill == "forward" else features


def look_up_features(
    pairs: DataFrame, activity: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Build the output of `pair_features` from precomputed tables.

    ``activity`` must have one row per pair and ``profiles`` one row per user.
    """
    with_profiles = lookup_join(pairs, profiles, ["user_id"], "left")
    joined = lookup_join(with_profiles, activity, PAIR, "left")
    return joined.select(
        *pairs.columns, *(F.col(name).cast("double") for name in FEATURES)
    )


def fill_missing_features(features: DataFrame) -> DataFrame:
    """Fill null age and gender with their "unknown" codes, and null counts with 0."""
    return features.fillna({**dict.fromkeys(ACTIVITY_FEATURES, 0), **UNKNOWN_CODES})


def pair_presale_activity(
    pairs: DataFrame, log: DataFrame, day: str = SALE_DAY
) -> DataFrame:
    """Compute each pair's recency, frequency and share of the user's actions before ``day``."""
    sale_date = parse_day(day)
    presale_log = with_valid_day(
        log.filter((F.col("time_stamp") < day) & all_not_null("user_id"))
    )
    count_exprs = {
        "actions_7d": F.count_if(
            F.col("day") >= sale_date - datetime.timedelta(days=7)
        ),
        "actions_30d": F.count_if(
            F.col("day") >= sale_date - datetime.timedelta(days=30)
        ),
        "actions_all": F.count("*"),
    }
    agg_exprs = {
        **count_exprs,
        "days_since_first": F.datediff(F.lit(sale_date), F.min("day")),
        "days_since_last": F.datediff(F.lit(sale_date), F.max("day")),
    }
    user_totals = presale_log.groupBy("user_id").agg(F.count("*").alias("user_actions"))
    pair_stats = (
        pair_actions(presale_log, pairs)
        .groupBy(*PAIR)
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
    )
    with_user_totals = lookup_join(
        pairs.select("row_id", *PAIR), user_totals, ["user_id"], "left"
    )
    attention_share = F.col("actions_all") / F.col("user_actions")
    return (
        lookup_join(with_user_totals, pair_stats, PAIR, "left")
        .fillna(0, list(count_exprs))
        .select("row_id", *PAIR, *agg_exprs, attention_share.alias("attention_share"))
    )
