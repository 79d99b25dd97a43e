"""Access to the standard tables in a data directory, each stored as ``NAME.parquet``."""

import posixpath

from pyspark.sql import DataFrame, SparkSession

from cartlens import schemas

TABLES = {
    "user_log": schemas.USER_LOG,
    "user_info": schemas.USER_INFO,
    "train_pairs": schemas.LABELLED_PAIRS,
    "test_pairs": schemas.PAIRS,
    "skip_users": schemas.SKIP_USERS,
    "user_log_lines": schemas.DELIVERED_LINES,
    "user_info_lines": schemas.DELIVERED_LINES,
    "skip_user_lines": schemas.TEXT_LINES,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a standard table."""
    return posixpath.join(data_dir, f"{name}.parquet")


def table_paths(data_dir: str, *names: str) -> list[str]:
    """Return the paths of several standard tables, in the given order."""
    return [table_path(data_dir, name) for name in names]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several standard tables, in the given order."""
    return [table(spark, data_dir, name) for name in names]
