"""Intermediate results stored in the cluster's shared directory, so they survive executor loss.

The directory is the session's ``spark.checkpoint.dir``. Each application uses its own
subdirectory, which is removed when the application ends.
"""

import posixpath
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from cartlens.sources import files

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_application_folders: dict[tuple[str, str], str] = {}
_table_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = files.make_temporary_folder(
            spark, f"file://{tempfile.gettempdir()}", "cartlens"
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside this application's scratch directory."""
    parent = shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, parent)
    if cache_key not in _application_folders:
        _application_folders[cache_key] = files.make_temporary_folder(
            spark, parent, "cartlens"
        )
    return posixpath.join(
        _application_folders[cache_key], f"{prefix}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to a scratch Parquet table and read it back.

    Downstream steps then benefit from column pruning, and joins are planned on the actual size.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "table")
    with _shuffle_cleanup_enabled(spark):
        df.write.parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _table_folders[materialized_df] = path
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files of scratch tables that will not be read again.

    Only DataFrames returned directly by ``materialize`` are affected. Others are ignored.
    """
    for df in dfs:
        if folder := _table_folders.pop(df, None):
            file_system, hadoop_path = files.locate(df.sparkSession, folder)
            file_system.delete(hadoop_path, True)


def replace_materialized(previous_df: DataFrame, next_df: DataFrame) -> DataFrame:
    """Materialize the next iteration's result, then release ``previous_df``."""
    materialized_df = materialize(next_df)
    release(previous_df)
    return materialized_df


def checkpoint(df: DataFrame) -> DataFrame:
    """Write the DataFrame to a reliable checkpoint, preserving its partitioning and ordering."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete a query's shuffle files when it ends instead of at garbage collection."""
    was_disabled = spark.conf.get(_SHUFFLE_CLEANUP).lower() == "false"
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if was_disabled:
            spark.conf.set(_SHUFFLE_CLEANUP, "false")
