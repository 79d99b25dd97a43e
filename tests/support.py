"""Helpers for building small tables and comparing results."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartlens import schemas
from cartlens.sources.data_folder import TABLES, table_path


def make_arrow_table(schema: StructType, rows: Iterable[tuple]) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[tuple]
) -> DataFrame:
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(struct_type, rows))


def make_log_row(
    user=1, item=10, cat=20, seller=30, day="1111", kind=schemas.PURCHASE
) -> tuple:
    """Build a user log row, defaulting to a purchase on the sale day."""
    return user, item, cat, seller, None, day, kind


def make_log_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    return make_df(spark, schemas.USER_LOG, rows)


def make_profiles_df(spark: SparkSession, *profiles: tuple) -> DataFrame:
    return make_df(spark, schemas.USER_INFO, profiles)


def make_lines_df(spark: SparkSession, **files: list[str]) -> DataFrame:
    lines = [(name, line) for name, content in files.items() for line in content]
    return make_df(
        spark, schemas.DELIVERED_LINES, [(n, *line) for n, line in enumerate(lines, 1)]
    )


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, nulls first."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def read_text_lines(directory: Path) -> list[str]:
    """Read the lines of the single part file in a directory."""
    (file,) = directory.glob("part-*")
    return file.read_text().splitlines()


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def plan_metric(df: DataFrame, node_name: str, metric: str) -> int:
    """Sum a metric over the plan nodes with the given name. Collect the DataFrame first."""

    def sum_metric(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_metric(node.plan())
        value = (
            node.metrics().apply(metric).value()
            if node.nodeName().strip() == node_name
            else 0
        )
        return value + sum(
            sum_metric(node.children().apply(n)) for n in range(node.children().size())
        )

    return sum_metric(df._jdf.queryExecution().executedPlan().executedPlan())


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each standard table."""
    conn = duckdb.connect()
    for name in TABLES:
        conn.read_parquet(table_path(data_dir, name)).create_view(name)
    return conn


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that columns, types and rows match the DuckDB query result, ignoring row order."""
    conn = connect_duckdb(data_dir)
    expected = conn.sql(sql).to_arrow_table()
    actual = df.toArrow()
    assert actual.column_names == expected.column_names
    assert [kind.id for kind in actual.schema.types] == [
        kind.id for kind in expected.schema.types
    ]
    assert_same_rows(
        *(zip(*table.to_pydict().values()) for table in (actual, expected))
    )


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows are equal as multisets, comparing floats to nine significant digits."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row}, expected {expected_row}"


def brute_force_auc(labels: pd.Series, scores: pd.Series) -> float:
    """Compute ROC AUC by comparing every positive with every negative."""
    margins = np.subtract.outer(
        scores[labels == 1].to_numpy(), scores[labels == 0].to_numpy()
    )
    return (np.sign(margins).mean() + 1) / 2


def _is_close(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-14)
    return one == other


def _sort_key(row: tuple) -> list:
    return [
        (v is not None, float(f"{v:.6g}") if isinstance(v, float) else v) for v in row
    ]
