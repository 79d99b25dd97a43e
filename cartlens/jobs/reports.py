"""Jobs that write rankings and demographic reports as text files of ``(key,value)`` lines."""

import logging
import posixpath
from functools import reduce
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType

from cartlens.analytics import demographics, rankings
from cartlens.analytics.rankings import DEFAULT_TOP_K
from cartlens.functions.days import parse_day
from cartlens.functions.predicates import is_engagement
from cartlens.ingest.parsing import item_actions_on_day
from cartlens.operators.ranking import ranking_order, add_row_numbers
from cartlens.schemas import SALE_DAY, build_schema
from cartlens.sources import files
from cartlens.sources.readers import (
    read_log,
    read_numbered_lines,
    read_profiles,
    read_skip_list,
    read_text,
)
from cartlens.sources.scratch import checkpoint, materialize
from cartlens.sources.writers import write_pairs_text, write_summary, write_table

logger = logging.getLogger(__name__)

Dimension = Literal["gender", "age_range"]

_SALE_DAY_REPORTS = {
    "items": lambda log, profiles_df, day: rankings.top_items(log, day),
    "young_merchants": rankings.top_young_merchants,
    "gender": lambda log, profiles_df, day: demographics.purchase_share(
        log, profiles_df, "gender", day
    ),
    "age": lambda log, profiles_df, day: demographics.purchase_share(
        log, profiles_df, "age_range", day
    ),
}
_REPORT_LINES_SCHEMA = build_schema(
    report=StringType(),
    line_no=IntegerType(),
    entry=LongType(),
    count=LongType(),
    ratio=DoubleType(),
)


def top_items(
    spark: SparkSession,
    log: str,
    output: str,
    day: str = SALE_DAY,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Save the k items with the most cart, purchase and favourite actions on the given day."""
    return _save_ranking(rankings.top_items(read_log(spark, log, day), day, k), output)


def top_items_from_lines(
    spark: SparkSession,
    lines: str,
    output: str,
    day: str = SALE_DAY,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Save the day's top k items directly from raw log text, skipping malformed lines."""
    actions_df = item_actions_on_day(read_text(spark, lines), day)
    return _save_ranking(rankings.top_items(actions_df, day, k), output)


def export_item_ranking(
    spark: SparkSession, log: str, output: str, day: str = SALE_DAY, n_files: int = 8
) -> DataFrame:
    """Export the day's full item ranking to files of similar size, ordered by file name.

    Each run publishes a new versioned directory under ``output``, such as ``export-00000001``, so
    the latest export is always complete and has no stale lines. Returns the lines read back from it.
    """
    counts_df = rankings.item_counts(read_log(spark, log, day), day)
    existing_exports = files.list_names(spark, output, "export-" + "[0-9]" * 8)
    last_version = (
        int(existing_exports[-1].removeprefix("export-")) if existing_exports else 0
    )
    export_name = f"export-{last_version + 1:08d}"
    with files.publishing(spark, output, export_name) as staging_dir:
        write_pairs_text(
            counts_df,
            "item_id",
            "count",
            ranking_order("item_id"),
            staging_dir,
            n_files,
        )
    return read_numbered_lines(spark, posixpath.join(output, export_name))


def top_young_merchants(
    spark: SparkSession,
    log: str,
    profiles: str,
    output: str,
    day: str = SALE_DAY,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Save the day's top k merchants among users under 30."""
    actions_df = read_log(spark, log, day)
    profiles_df = read_profiles(spark, profiles)
    return _save_ranking(
        rankings.top_young_merchants(actions_df, profiles_df, day, k), output
    )


def top_merchants_excluding(
    spark: SparkSession,
    log: str,
    skip_list: str,
    output: str,
    day: str = SALE_DAY,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Save the day's top k merchants, excluding actions by users on the skip list.

    The number of actions that passed the filters is saved in the output summary.
    """
    actions_df = read_log(spark, log, day)
    skip_list_df = read_skip_list(spark, skip_list)
    files.require_empty_folder(spark, output)
    counts_df = checkpoint(
        rankings.unlisted_merchant_counts(actions_df, skip_list_df, day)
    )
    n_matched = counts_df.agg(F.sum("count")).first()[0] or 0
    logger.info("%d actions passed the day, action and skip-list filters", n_matched)
    ranking_df = rankings.top_merchants(counts_df, k)
    write_pairs_text(
        ranking_df, "seller_id", "count", ranking_order("seller_id"), output
    )
    write_summary(spark, output, {"matched_actions": n_matched})
    return ranking_df


def purchase_share(
    spark: SparkSession,
    dimension: Dimension,
    log: str,
    profiles: str,
    output: str,
    day: str = SALE_DAY,
) -> DataFrame:
    """Save the share of the day's purchases by gender or age range."""
    actions_df = read_log(spark, log, day)
    profiles_df = read_profiles(spark, profiles)
    files.require_empty_folder(spark, output)
    shares_df = checkpoint(
        demographics.purchase_share(actions_df, profiles_df, dimension, day)
    )
    write_pairs_text(shares_df, dimension, "ratio", [dimension], output)
    return shares_df


def buyer_share(
    spark: SparkSession, dimension: Dimension, log: str, profiles: str
) -> DataFrame:
    """Return the share of distinct buyers in the full log by gender or age range.

    The inputs remain registered in the session as the SQL views Tlog and Tinfo.
    """
    actions_df = read_log(spark, log)
    profiles_df = read_profiles(spark, profiles)
    demographics.register_views(actions_df, profiles_df)
    return demographics.buyer_share(actions_df, profiles_df, dimension)


def sql(spark: SparkSession, log: str, profiles: str, statement: str) -> DataFrame:
    """Run a Spark SQL query with the log registered as Tlog and the profiles as Tinfo."""
    demographics.register_views(read_log(spark, log), read_profiles(spark, profiles))
    return spark.sql(statement)


def sale_day_report(
    spark: SparkSession, log: str, profiles: str, output: str, day: str = SALE_DAY
) -> DataFrame:
    """Save the day's four reports to separate directories. A rerun writes only the missing ones.

    A report directory is published only once complete. Alongside the text, it stores the rows in a
    hidden table named after the day, which is used to load the result and to detect a day mismatch.
    """
    parse_day(day)
    actions_df = read_log(spark, log, day)
    profiles_df = read_profiles(spark, profiles)
    rows_subdir = posixpath.join("_rows", day)
    table_paths = {
        name: posixpath.join(output, name, rows_subdir) for name in _SALE_DAY_REPORTS
    }
    missing = [
        name for name, path in table_paths.items() if not files.exists(spark, path)
    ]
    if conflicts := set(missing).intersection(files.list_names(spark, output)):
        raise FileExistsError(
            f"{output} has {sorted(conflicts)}, but not as reports for day {day}"
        )
    logger.info("Reports still to write: %s", missing)
    if missing:
        # Materialize so that all reports share a single scan of the log.
        engagement_df = materialize(
            actions_df.filter(is_engagement()).drop("cat_id", "brand_id")
        )
        for name in missing:
            report = _SALE_DAY_REPORTS[name](engagement_df, profiles_df, day)
            with files.publishing(spark, output, name) as staging_dir:
                _save_report(name, report, staging_dir, rows_subdir)
    report_dfs = (
        spark.read.schema(_REPORT_LINES_SCHEMA).parquet(path)
        for path in table_paths.values()
    )
    return reduce(DataFrame.union, report_dfs)


def _save_ranking(ranking_df: DataFrame, output: str) -> DataFrame:
    files.require_empty_folder(ranking_df.sparkSession, output)
    key_col = ranking_df.columns[0]
    ranking_df = checkpoint(ranking_df)
    write_pairs_text(ranking_df, key_col, "count", ranking_order(key_col), output)
    return ranking_df


def _save_report(name: str, report: DataFrame, folder: str, rows_subdir: str) -> None:
    is_ranking = "ratio" not in report.columns
    order, value_col = (
        (ranking_order("entry"), "count") if is_ranking else (["entry"], "ratio")
    )
    entries_df = report.withColumnRenamed(report.columns[0], "entry").withColumn(
        "report", F.lit(name)
    )
    lines = checkpoint(
        add_row_numbers(entries_df, order, "line_no").to(_REPORT_LINES_SCHEMA)
    )
    write_pairs_text(lines, "entry", value_col, ["line_no"], folder)
    write_table(lines, posixpath.join(folder, rows_subdir))
