"""Plans for item and merchant rankings."""

from pyspark.sql import DataFrame, SparkSession

from cartlens.analytics import rankings
from cartlens.jobs import reports
from cartlens.sources.data_folder import table, table_path, table_paths, tables
from cartlens.sources.scratch import scratch_path


def top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 items by sale-day add-to-cart, purchase and favourite actions."""
    log_path = table_path(data_dir, "user_log")
    return reports.top_items(spark, log_path, scratch_path(spark, "ranking"))


def top_items_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top 100 sale-day items directly from raw log lines, without ingesting them."""
    lines_path = table_path(data_dir, "user_log_lines")
    return reports.top_items_from_lines(
        spark, lines_path, scratch_path(spark, "ranking")
    )


def export_item_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full sale-day item ranking to eight sorted text files and read it back."""
    log_path = table_path(data_dir, "user_log")
    return reports.export_item_ranking(spark, log_path, scratch_path(spark, "ranking"))


def top_young_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 sale-day merchants among users under 30."""
    input_paths = table_paths(data_dir, "user_log", "user_info")
    return reports.top_young_merchants(
        spark, *input_paths, scratch_path(spark, "ranking")
    )


def top_merchants_excluding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 sale-day merchants, excluding users on the skip list."""
    input_paths = table_paths(data_dir, "user_log", "skip_users")
    return reports.top_merchants_excluding(
        spark, *input_paths, scratch_path(spark, "ranking")
    )


def matched_event_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the actions included in the skip-list ranking, for auditing."""
    return rankings.matched_event_count(
        *tables(spark, data_dir, "user_log", "skip_users")
    )


def sale_day_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of the four sale-day reports: items, under-30 merchants, gender and age."""
    input_paths = table_paths(data_dir, "user_log", "user_info")
    return reports.sale_day_report(spark, *input_paths, scratch_path(spark, "reports"))


def daily_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 items for each day."""
    return rankings.daily_top_items(table(spark, data_dir, "user_log"))


def top_items_per_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merchant's top 10 sale-day items and their share of its activity."""
    return rankings.top_items_per_merchant(table(spark, data_dir, "user_log"))


def top_merchants_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 sale-day merchants for each age range and gender."""
    return rankings.top_merchants_by_segment(
        *tables(spark, data_dir, "user_log", "user_info")
    )


def young_ranking_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the merchant ranking based on known age with the one based on the skip list."""
    inputs = tables(spark, data_dir, "user_log", "user_info", "skip_users")
    return rankings.young_ranking_reconciliation(*inputs)


def item_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all items by popularity with a cumulative share to measure demand concentration."""
    return rankings.item_concentration(table(spark, data_dir, "user_log"))
