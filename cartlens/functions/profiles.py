"""Helpers for unknown age and gender values, represented as either null or a sentinel code."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartlens.schemas import UNKNOWN_AGE, UNKNOWN_GENDER

UNKNOWN_CODES = {"age_range": UNKNOWN_AGE, "gender": UNKNOWN_GENDER}


def unknowns_as_null() -> dict[str, Column]:
    """Return ``withColumns`` expressions that map unknown ``age_range`` and ``gender`` to null."""
    return {
        name: F.nullif(F.col(name), F.lit(code)) for name, code in UNKNOWN_CODES.items()
    }
