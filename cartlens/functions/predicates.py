"""Filter predicates for the activity log and profiles. Null values never match."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartlens.schemas import CLICK, PURCHASE


def all_not_null(*columns: str) -> Column:
    """Match rows where all columns are non-null. Unlike ``dropna``, this pushes down to Parquet."""
    return reduce(operator.and_, (F.col(name).isNotNull() for name in columns))


def on_day(day: str) -> Column:
    """Match actions whose ``time_stamp`` equals the given ``MMdd`` string."""
    return F.col("time_stamp") == day


def is_action(*codes: int) -> Column:
    """Match actions with any of the given action type codes."""
    return F.col("action_type").isin(*codes)


def is_purchase() -> Column:
    """Match purchase actions."""
    return is_action(PURCHASE)


def is_engagement() -> Column:
    """Match non-click actions: add-to-cart, purchase, favourite or an unknown code."""
    return F.col("action_type") != CLICK


def is_young() -> Column:
    """Match profiles in the age bands under 30."""
    return F.col("age_range").between(1, 3)


def is_known(dimension: str) -> Column:
    """Match profiles whose ``age_range`` or ``gender`` is neither unknown nor out of range."""
    min_code, max_code = {"age_range": (1, 8), "gender": (0, 1)}[dimension]
    return F.col(dimension).between(min_code, max_code)
