"""Output writers. Each requires a new or empty directory to avoid overwriting earlier results."""

import json
import posixpath
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from cartlens.sources import files

# Table readers skip directories whose name starts with an underscore.
SUMMARY = "_reports/summary.json"

# Spark pads part file numbers to five digits, so beyond this the names no longer sort in order.
_MAX_ORDERED_FILES = 100_000


def _writer(rows: DataFrame, folder: str) -> DataFrameWriter:
    files.require_empty_folder(rows.sparkSession, folder)
    return rows.write.mode("append")


def write_table(rows: DataFrame, folder: str) -> DataFrame:
    """Write the rows as Parquet and return the saved table."""
    _writer(rows, folder).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def write_csv(rows: DataFrame, folder: str) -> DataFrame:
    """Write the rows as CSV with a header in each file, and return the saved table.

    Nulls are written as empty fields, and empty strings as ``""``.
    """
    _writer(rows, folder).csv(
        folder,
        header=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return rows.sparkSession.read.csv(folder, rows.schema, header=True, nullValue=r"\N")


def write_pairs_text(
    report_df: DataFrame,
    key_col: str,
    value_col: str,
    order_by: Sequence[Column | str],
    folder: str,
    n_files: int = 1,
) -> None:
    """Write a report as sorted ``(key,value)`` lines.

    A single file suits a small report, such as a top 100. With more files, the rows are range
    partitioned, so reading the files in name order gives the global sort order.
    """
    if not 1 <= n_files <= _MAX_ORDERED_FILES:
        raise ValueError(
            f"The number of files must be 1 to {_MAX_ORDERED_FILES}, not {n_files}"
        )
    partitioned_df = (
        report_df.repartition(1)
        if n_files == 1
        else report_df.repartitionByRange(n_files, *order_by)
    )
    line_col = F.format_string("(%s,%s)", F.col(key_col), F.col(value_col))
    lines_df = partitioned_df.sortWithinPartitions(*order_by).select(line_col)
    _writer(lines_df, folder).text(folder)


def write_summary(spark: SparkSession, folder: str, metrics: dict) -> None:
    """Write a job's summary metrics as JSON inside its output directory."""
    files.write_note(
        spark, posixpath.join(folder, SUMMARY), json.dumps(metrics, indent=2)
    )
