"""Streaming sources that read a single file, or files as they arrive in a directory.

A file must be complete when it appears, so write it elsewhere and move it in.
"""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from cartlens.sources import files
from cartlens.sources.readers import FILES_PER_BATCH, lines_with_file_metadata


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files with an explicit schema."""
    reader = _stream_reader(spark, files_per_batch).schema(schema)
    return reader.parquet(_resolve_stream_path(spark, path)).select(*schema.names)


def read_text_stream(
    spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream text files via `lines_with_file_metadata`. A log store numbers the lines on ingest."""
    reader = _stream_reader(spark, files_per_batch)
    return lines_with_file_metadata(
        reader.text(_resolve_stream_path(spark, path), lineSep="\n")
    )


def _stream_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    # By default Spark ignores files modified more than a week before the newest one.
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def _resolve_stream_path(spark: SparkSession, path: str) -> str:
    """Convert a file path to a glob matching only that file; the file source rejects file paths."""
    if not files.is_file(spark, path):
        return path
    folder, file_name = posixpath.split(path)
    return posixpath.join(folder, "{" + files.literal_pattern(file_name) + "}")
