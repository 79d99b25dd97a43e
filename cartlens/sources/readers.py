"""Readers for Parquet, delimited text, versioned tables and catalog tables (``table:NAME``).

A path may be a file, directory or glob; the format is detected from its content. Missing inputs or
columns fail fast, before a job writes any output. Values that cannot be cast become null.
"""

import json
import posixpath
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from cartlens import schemas
from cartlens.functions.days import day_key
from cartlens.functions.predicates import on_day
from cartlens.ingest.parsing import parse_skip_list
from cartlens.operators.joins import lookup_join
from cartlens.operators.ordering import running_totals
from cartlens.operators.ranking import add_row_numbers
from cartlens.sources import files
from cartlens.sources.scratch import materialize, release, replace_materialized
from cartlens.sources.versioned import open_table
from cartlens.sources.writers import SUMMARY

CATALOG_PREFIX = "table:"
_PARQUET_MAGIC = b"PAR1"

FILES_PER_BATCH = 1000


def read_table(spark: SparkSession, source: str, schema: StructType) -> DataFrame:
    """Read a table or a CSV with a header into ``schema``, matching columns by name.

    If the schema declares ``row_id`` and the CSV lacks it, IDs are generated in file order.
    """
    df = _try_read_typed_table(spark, source)
    if df is None:
        return _read_csv(spark, source, schema)
    return _conform_to_schema(df, schema, source)


def read_log(spark: SparkSession, source: str, day: str | None = None) -> DataFrame:
    """Read the activity log, optionally for one day, using partition pruning where possible."""
    df = _try_read_typed_table(spark, source)
    if df is None:
        log = _read_csv(spark, source, schemas.USER_LOG)
    else:
        if day is not None and "day_key" in df.columns:
            df = df.filter(F.col("day_key") == day_key(F.lit(day)))
        log = _conform_to_schema(df, schemas.USER_LOG, source)
    return log if day is None else log.filter(on_day(day))


def read_profiles(spark: SparkSession, source: str) -> DataFrame:
    """Read the user profiles."""
    return read_table(spark, source, schemas.USER_INFO)


def read_pairs(spark: SparkSession, source: str) -> DataFrame:
    """Read user-merchant pairs, including the ``label`` column if present."""
    df = _try_read_typed_table(spark, source)
    columns = (_open_csv(spark, source) if df is None else df).columns
    schema = schemas.LABELLED_PAIRS if "label" in columns else schemas.PAIRS
    return (
        _read_csv(spark, source, schema)
        if df is None
        else _conform_to_schema(df, schema, source)
    )


def read_skip_list(spark: SparkSession, source: str) -> DataFrame:
    """Read the skip list from a table of IDs, a table of raw lines or text with one ID per line."""
    df = _try_read_typed_table(spark, source)
    if df is None:
        return parse_skip_list(_open_text(spark, source).toDF("raw_line"))
    if "raw_line" in df.columns:
        return parse_skip_list(df)
    return _conform_to_schema(df, schemas.SKIP_USERS, source)


def read_text(spark: SparkSession, source: str) -> DataFrame:
    """Read ``raw_line`` from plain text files or from a table of lines."""
    df = _try_read_typed_table(spark, source)
    if df is None:
        return _open_text(spark, source).toDF("raw_line")
    return _conform_to_schema(df, schemas.TEXT_LINES, source)


def read_deliveries(spark: SparkSession, source: str) -> DataFrame:
    """Read ``(line_id, file_name, raw_line)`` from plain text files or from a table of lines.

    Text files are identified by full path, and path order is treated as delivery order.
    """
    df = _try_read_typed_table(spark, source)
    if df is None:
        df = number_in_file_order(
            lines_with_file_metadata(_open_text(spark, source)), "line_id"
        )
    return _conform_to_schema(df, schemas.DELIVERED_LINES, source)


def read_new_deliveries(
    spark: SparkSession,
    source: str,
    processed_files: DataFrame,
    files_per_batch: int = FILES_PER_BATCH,
) -> Iterator[DataFrame]:
    """Yield batches of lines from files whose ``file_name`` is not in ``processed_files``.

    Processed text files are not scanned. New ones are returned in the format of
    ``lines_with_file_metadata``, without line numbers.
    """
    df = _try_read_typed_table(spark, source)
    if df is not None:
        lines = _conform_to_schema(df, schemas.DELIVERED_LINES, source)
        yield lookup_join(lines, processed_files, ["file_name"], "left_anti")
        return
    all_files = (
        spark.read.format("binaryFile").load(source).select("path", _file_name())
    )
    pending_files = materialize(
        all_files.join(processed_files, "file_name", "left_anti")
    )
    last_path = ""
    while (
        batch := pending_files.filter(F.col("path") > last_path)
        .orderBy("path")
        .take(files_per_batch)
    ):
        yield lines_with_file_metadata(
            _open_text(spark, [files.literal_pattern(row.path) for row in batch])
        )
        last_path = batch[-1].path
    release(pending_files)


def read_csv_inferred(spark: SparkSession, source: str) -> DataFrame:
    """Read a CSV with a header using schema inference, which costs an extra pass over the files.

    ``time_stamp`` is kept as a string to preserve the leading zero in days such as ``0512``.
    """
    inferred_schema = spark.read.csv(
        source, header=True, inferSchema=True, nullValue=r"\N"
    ).schema
    fields = [
        StructField(f.name, StringType()) if f.name == "time_stamp" else f
        for f in inferred_schema
    ]
    return spark.read.csv(source, StructType(fields), header=True, nullValue=r"\N")


def read_log_inferred(spark: SparkSession, source: str) -> tuple[DataFrame, StructType]:
    """Read a log CSV with a header and return it with the schema inferred from all rows.

    To keep inference from corrupting values, columns not inferred as integers are read as strings
    and then cast, since a double would round a long ID. ``time_stamp`` is kept as a string, with
    any missing leading zero restored.
    """
    if _try_read_typed_table(spark, source) is not None:
        raise ValueError(f"{source} is a typed table, not CSV")
    options = {
        "header": True,
        "enforceSchema": False,
        "multiLine": _has_multiline_records(spark, source),
    }
    inferred_df = spark.read.csv(source, inferSchema=True, **options)
    _require_columns(inferred_df, schemas.USER_LOG.names, source)
    integral_types = {
        f.name: f.dataType
        for f in inferred_df.schema
        if isinstance(f.dataType, IntegralType)
    }
    integral_types.pop("time_stamp", None)
    read_schema = schemas.build_schema(
        **{name: integral_types.get(name, StringType()) for name in inferred_df.columns}
    )
    log = spark.read.csv(source, read_schema, **options).select(
        [
            (
                F.col(field.name).try_cast(field.dataType)
                if field.name in integral_types
                else _cast_csv_column(field)
            )
            for field in schemas.USER_LOG
        ]
    )
    padded_day = F.nullif(
        F.regexp_replace("time_stamp", r"\A([0-9]{3})\z", "0$1"), F.lit("")
    )
    return log.withColumn("time_stamp", padded_day), inferred_df.schema


def read_pairs_text(spark: SparkSession, source: str, schema: StructType) -> DataFrame:
    """Read a saved report of ``(key,value)`` lines into the two columns of ``schema``."""
    parts = (F.regexp_extract("value", r"^\((.*),(.*)\)$", group) for group in (1, 2))
    return spark.read.text(source).select(
        *(
            part.try_cast(field.dataType).alias(field.name)
            for part, field in zip(parts, schema)
        )
    )


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a report as ``(line_no, file_no, line)``, numbering non-empty files in name order."""
    lines = number_in_file_order(
        lines_with_file_metadata(_open_text(spark, folder)), "line_no"
    )
    file_numbers = materialize(
        add_row_numbers(lines.select("file_name").distinct(), ["file_name"], "file_no")
    )
    numbered_df = lookup_join(lines, file_numbers, ["file_name"])
    return numbered_df.select("line_no", "file_no", F.col("raw_line").alias("line"))


def read_summary(spark: SparkSession, output_path: str) -> dict:
    """Read the summary metrics that a job saved with its output."""
    return json.loads(files.read_text_file(spark, posixpath.join(output_path, SUMMARY)))


def lines_with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Select ``file_name``, ``raw_line`` and ``_split`` from a batch or streaming text source."""
    return text_df.select(_file_name(), F.col("value").alias("raw_line"), _file_split())


def number_in_file_order(df: DataFrame, output_col: str, start: int = 1) -> DataFrame:
    """Replace ``_split`` with a row number ordered by file path and line position.

    Only the splits are sorted, not the rows. Row numbers are consecutive, so they do not depend on
    how the files are split. The result is materialized as a scratch table.
    """
    # Materialize once: a second scan could split the files differently if executors change.
    indexed_df = materialize(df.withColumn("_row", F.monotonically_increasing_id()))
    split_stats = indexed_df.groupBy("_split").agg(
        F.count("*").alias("rows"), F.max("_row").alias("last")
    )
    cumulative_counts = running_totals(split_stats, ["_split"], {"end": F.col("rows")})
    offsets = materialize(
        cumulative_counts.selectExpr("_split", "end - last AS _shift")
    )
    row_number = F.col("_row") + F.col("_shift") + (start - 1)
    numbered_df = lookup_join(indexed_df, offsets, ["_split"]).withColumn(
        output_col, row_number
    )
    result = replace_materialized(
        indexed_df, numbered_df.drop("_split", "_row", "_shift")
    )
    release(offsets)
    return result


def _file_split() -> Column:
    return F.struct("_metadata.file_path", "_metadata.file_block_start").alias("_split")


def _file_name() -> Column:
    """Return each row's full source file path, normalized across batch and streaming reads."""
    # Spark percent-encodes the path. Escape literal "+" so url_decode does not turn it into a space.
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    return F.replace(path, F.lit(":///"), F.lit(":/")).alias("file_name")


def _try_read_typed_table(spark: SparkSession, source: str) -> DataFrame | None:
    """Read ``source`` as a catalog, versioned or Parquet table, or return None if it is text."""
    if source.startswith(CATALOG_PREFIX):
        return spark.table(source.removeprefix(CATALOG_PREFIX))
    if versioned_table := open_table(spark, source):
        return versioned_table.read()
    if files.read_leading_bytes(spark, source, len(_PARQUET_MAGIC)) == _PARQUET_MAGIC:
        return spark.read.parquet(source)
    return None


def _open_text(spark: SparkSession, source: str | list[str]) -> DataFrame:
    # Treat a bare carriage return as part of a malformed line, not as a line separator.
    return spark.read.text(source, lineSep="\n")


def _has_multiline_records(spark: SparkSession, source: str) -> bool:
    """Check for quoted newlines, which require ``multiLine`` mode and make files unsplittable."""
    quoted_lines = spark.read.text(source).filter(F.col("value").contains('"'))
    quote_count = F.regexp_count(F.regexp_replace("value", r"\\.", ""), F.lit('"'))
    return not quoted_lines.filter(quote_count % 2 == 1).isEmpty()


def _open_csv(spark: SparkSession, source: str) -> DataFrame:
    """Read CSV with all columns as strings. The read fails if headers differ between files."""
    # Unquoted empty fields are always null; a custom nullValue keeps a quoted "" as an empty string.
    return spark.read.csv(source, header=True, enforceSchema=False, nullValue=r"\N")


def _read_csv(spark: SparkSession, source: str, schema: StructType) -> DataFrame:
    raw_df = _open_csv(spark, source)
    _require_columns(
        raw_df, [name for name in schema.names if name != "row_id"], source
    )
    if "row_id" in schema.names and "row_id" not in raw_df.columns:
        raw_df = number_in_file_order(raw_df.select("*", _file_split()), "row_id")
    is_repeated_header = F.col(schema.names[-1]).eqNullSafe(schema.names[-1])
    return raw_df.filter(~is_repeated_header).select(*map(_cast_csv_column, schema))


def _cast_csv_column(field: StructField) -> Column:
    """Cast a CSV column to its declared type.

    Accept integers formatted like ``3.0``, which exports produce in columns with missing values.
    """
    column = F.col(field.name)
    if isinstance(field.dataType, IntegralType):
        column = F.when(
            column.endswith(".0"), F.left(column, F.length(column) - 2)
        ).otherwise(column)
    return column.try_cast(field.dataType).alias(field.name)


def _conform_to_schema(df: DataFrame, schema: StructType, source: str) -> DataFrame:
    _require_columns(df, schema.names, source)
    casts = (
        f"try_cast({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in schema
    )
    return df.selectExpr(*casts)


def _require_columns(df: DataFrame, names: list[str], source: str) -> None:
    if missing := [name for name in names if name not in df.columns]:
        raise ValueError(f"{source} lacks the columns {', '.join(missing)}")
