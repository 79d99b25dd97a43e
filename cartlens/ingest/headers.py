"""Header validation and schema inference for delivered CSV files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartlens.functions.fields import trimmed_fields
from cartlens.operators.joins import lookup_join
from cartlens.sources.scratch import materialize

# Ordered from narrowest to widest: each type accepts all values of the preceding types.
_TYPES = ["int", "bigint", "double", "string"]


def file_headers(lines: DataFrame) -> DataFrame:
    """Return ``(file_name, header)`` with the fields of each file's first line."""
    first_line = F.min_by("raw_line", "line_id")
    return lines.groupBy("file_name").agg(trimmed_fields(first_line).alias("header"))


def unexpected_headers(lines: DataFrame, schema: StructType) -> DataFrame:
    """Return the name and header of each file whose header does not exactly match the schema."""
    return file_headers(lines).filter(F.col("header") != F.lit(schema.names))


def infer_csv_schema(lines: DataFrame) -> DataFrame:
    """Infer the name and narrowest type of each column in each file, using all of its values."""
    headers = materialize(file_headers(lines))
    truncated_fields = F.slice("fields", 1, F.size("header"))
    column_stats = (
        lookup_join(lines.select("file_name", "raw_line"), headers, ["file_name"])
        .withColumn("fields", trimmed_fields("raw_line"))
        .select(
            "file_name",
            F.posexplode(F.when(F.col("fields") != F.col("header"), truncated_fields)),
        )
        .filter(F.col("col") != "")
        .groupBy("file_name", "pos")
        .agg(
            F.max(_infer_type_index(F.col("col"))).alias("widest"),
            F.count("*").alias("n_values"),
        )
    )
    return (
        headers.select("file_name", F.posexplode("header").alias("pos", "column_name"))
        .join(column_stats, ["file_name", "pos"], "left")
        .select(
            "file_name",
            (F.col("pos") + 1).alias("field_no"),
            "column_name",
            F.coalesce(F.get(F.lit(_TYPES), "widest"), F.lit("string")).alias(
                "inferred_type"
            ),
            F.zeroifnull("n_values").alias("n_values"),
        )
    )


def _infer_type_index(value: Column) -> Column:
    long_value = F.when(value.rlike(r"\A-?[0-9]++\z"), value.try_cast("long"))
    is_decimal = value.rlike(r"\A-?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?\z")
    return (
        F.when(long_value.between(-(2**31), 2**31 - 1), _TYPES.index("int"))
        .when(long_value.isNotNull(), _TYPES.index("bigint"))
        .when(is_decimal, _TYPES.index("double"))
        .otherwise(_TYPES.index("string"))
    )
