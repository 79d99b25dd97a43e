"""Join the action log to user profiles and apply user exclusion lists."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.functions.predicates import is_known, all_not_null
from cartlens.functions.profiles import unknowns_as_null
from cartlens.operators.joins import lookup_join


def with_merchant_id(log: DataFrame) -> DataFrame:
    """Rename ``seller_id`` to ``merchant_id`` to match the user-merchant pair tables."""
    return log.withColumnRenamed("seller_id", "merchant_id")


def join_profiles(log: DataFrame, info: DataFrame) -> DataFrame:
    """Join each action to every profile row of its user, with unknown age and gender as null."""
    return lookup_join(
        with_merchant_id(log), info.withColumns(unknowns_as_null()), ["user_id"]
    )


def exclude_users(log: DataFrame, excluded_users: DataFrame) -> DataFrame:
    """Drop the actions of ``excluded_users``. Actions with a null ``user_id`` are always kept."""
    excluded_ids = (
        excluded_users.filter(all_not_null("user_id")).select("user_id").distinct()
    )
    return lookup_join(log, excluded_ids, ["user_id"], "left_anti")


def one_profile_per_user(info: DataFrame) -> DataFrame:
    """Deduplicate profiles by user, taking the maximum known age band and gender (null if none)."""
    max_exprs = (F.max(expr).alias(name) for name, expr in unknowns_as_null().items())
    return info.filter(all_not_null("user_id")).groupBy("user_id").agg(*max_exprs)


def profile_row_counts(
    info: DataFrame, group_cols: Sequence[Column | str] = ()
) -> DataFrame:
    """Count profile rows by user and ``group_cols``, as ``weight``.

    The reports count an action once per profile row. Joining these weights instead of the rows
    gives the same counts without join fan-out for users with duplicate profiles.
    """
    profiles = info.filter(all_not_null("user_id"))
    return profiles.groupBy("user_id", *group_cols).agg(F.count("*").alias("weight"))


def known_profile_values(info: DataFrame, dimension: str) -> DataFrame:
    """Return each user's distinct known values of ``age_range`` or ``gender``."""
    profiles = info.filter(all_not_null("user_id") & is_known(dimension))
    return profiles.select("user_id", dimension).distinct()
