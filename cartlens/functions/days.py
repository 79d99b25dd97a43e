"""Date utilities for log days, which are ``MMdd`` strings within a single non-leap year."""

import datetime
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The log does not record a year. Any non-leap year gives the same date differences.
_YEAR = 2023

# Matches days 1-28 of any month, 29 and 30 outside February, and 31 in 31-day months.
_MMDD_PATTERN = (
    "(?:0[1-9]|1[0-2])(?:0[1-9]|1[0-9]|2[0-8])"
    "|(?:0[13-9]|1[0-2])(?:29|30)"
    "|(?:0[13578]|1[02])31"
)


def is_valid_day(day_col: Column) -> Column:
    """Check whether the value is exactly a four-digit ``MMdd`` date."""
    return day_col.rlike(rf"\A(?:{_MMDD_PATTERN})\z")


def day_key(day_col: Column) -> Column:
    """Return the stored log's partition key: the day if it is valid, otherwise 'unknown'."""
    return F.when(is_valid_day(day_col), day_col).otherwise("unknown")


def format_day(date: Column | str) -> Column:
    """Format a date as ``MMdd``."""
    return F.date_format(date, "MMdd")


def parse_day(day: str) -> datetime.date:
    """Parse an ``MMdd`` string into a date comparable with ``day`` from `with_valid_day`."""
    if not re.fullmatch(_MMDD_PATTERN, day):
        raise ValueError(f"{day!r} is not a day in the form MMdd")
    return datetime.date(_YEAR, int(day[:2]), int(day[2:]))


def days_before(day: str, count: int) -> list[str]:
    """Return up to ``count`` days preceding ``day``, stopping at the start of the year."""
    prior_dates = (
        parse_day(day) - datetime.timedelta(days=n) for n in range(1, count + 1)
    )
    return [f"{date:%m%d}" for date in prior_dates if date.year == _YEAR]


def with_valid_day(log: DataFrame) -> DataFrame:
    """Filter to rows with a valid ``time_stamp`` and add it as the date column ``day``."""
    # Unlike make_date, this cannot fail even if the optimizer reorders it. It also avoids date parsing.
    month_starts = ", ".join(f"DATE '{_YEAR}-{month}-1'" for month in range(1, 13))
    mmdd = "try_cast(time_stamp AS INT)"
    day = F.expr(
        f"date_add(get(array({month_starts}), int({mmdd} DIV 100) - 1), {mmdd} % 100 - 1)"
    )
    return log.filter(is_valid_day(F.col("time_stamp"))).withColumn("day", day)
