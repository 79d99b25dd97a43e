"""Field parsing for unquoted CSV lines. Invalid values become null, even in ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from cartlens.functions.days import is_valid_day


def trimmed(text: Column) -> Column:
    """Strip leading and trailing spaces, tabs and carriage returns."""
    return F.btrim(text, F.lit(" \t\r"))


def split_line(line: Column | str) -> Column:
    """Split a line into untrimmed fields, keeping empty ones."""
    return F.split(line, ",", -1)


def trimmed_fields(line: Column | str) -> Column:
    """Split a line into trimmed fields."""
    return F.transform(split_line(line), trimmed)


def field_at(fields: Column, index: int) -> Column:
    """Return the trimmed field at a zero-based index, or null if it is out of range."""
    return trimmed(F.get(fields, index))


def as_number(field: Column, data_type: DataType | str) -> Column:
    """Cast ASCII digits with an optional ``.0`` suffix. Invalid or overflowing values become null."""
    digits = F.substring_index(field, ".", 1)
    return F.when(field.rlike(r"\A[0-9]++(?:\.0)?\z"), digits.try_cast(data_type))


def as_day(field: Column) -> Column:
    """Return a valid ``MMdd`` day or null, restoring the leading zero that some exports drop."""
    padded = F.when(F.length(field) == 3, F.concat(F.lit("0"), field)).otherwise(field)
    return F.when(is_valid_day(padded), padded)
