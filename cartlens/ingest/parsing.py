"""Parsers that convert the ``raw_line`` column to typed rows. Malformed lines never fail a job."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from cartlens import schemas
from cartlens.functions.fields import as_day, as_number, field_at, split_line, trimmed
from cartlens.functions.profiles import unknowns_as_null


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Add the seven log columns and a ``damaged`` flag, dropping headers and blank lines."""
    return _parse_by_position(lines, schemas.USER_LOG)


def parse_profile_lines(lines: DataFrame) -> DataFrame:
    """Add the profile columns and a ``damaged`` flag, dropping headers and blank lines.

    Sentinel codes for unknown age and gender become null without setting ``damaged``.
    """
    return _parse_by_position(lines, schemas.USER_INFO).withColumns(unknowns_as_null())


def parse_skip_list(lines: DataFrame) -> DataFrame:
    """Return the distinct user ids from lines that contain only a single id."""
    user_id = as_number(trimmed(F.col("raw_line")), "long")
    return lines.select(user_id.alias("user_id")).dropna().distinct()


def item_actions_on_day(lines: DataFrame, day: str) -> DataFrame:
    """Return ``(item_id, time_stamp, action_type)`` for log lines whose day field equals ``day``.

    This is much cheaper than a full parse because most lines are filtered out before splitting.
    """
    index_of = schemas.USER_LOG.names.index
    fields = F.col("fields")
    return (
        lines.filter(F.col("raw_line").contains(day))
        .select(split_line("raw_line").alias("fields"))
        .select(
            as_number(field_at(fields, index_of("item_id")), "long").alias("item_id"),
            field_at(fields, index_of("time_stamp")).alias("time_stamp"),
            as_number(field_at(fields, index_of("action_type")), "int").alias(
                "action_type"
            ),
        )
        .filter(F.col("time_stamp") == day)
    )


def _parse_by_position(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse fields by position, setting ``damaged`` on a wrong field count or unparseable value."""
    line = F.col("raw_line")
    is_blank = trimmed(line) == ""
    is_header = trimmed(F.substring_index(line, ",", 1)) == schema.names[0]
    raw_cols = {name: f"_{name}_text" for name in schema.names}
    parse_failures = (
        (F.col(raw_cols[name]) != "") & F.col(name).isNull() for name in schema.names
    )
    return (
        lines.filter(~is_blank & ~is_header)
        .withColumn("_fields", split_line(line))
        .withColumns(
            {c: field_at(F.col("_fields"), i) for i, c in enumerate(raw_cols.values())}
        )
        .withColumns(
            {
                field.name: _parse_field(F.col(raw_cols[field.name]), field)
                for field in schema
            }
        )
        .withColumn(
            "damaged",
            reduce(operator.or_, parse_failures, F.size("_fields") != len(schema)),
        )
        .drop("_fields", *raw_cols.values())
    )


def _parse_field(text: Column, field: StructField) -> Column:
    return (
        as_day(text) if field.name == "time_stamp" else as_number(text, field.dataType)
    )
