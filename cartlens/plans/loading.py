"""Plans for ingestion, stored table updates and data quality checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.analytics import quality
from cartlens.analytics.features import pair_actions
from cartlens.ingest.activity_store import PairActivityStore
from cartlens.ingest.compaction import compact
from cartlens.ingest.log_store import LogStore
from cartlens.jobs import loading
from cartlens.schemas import SALE_DAY
from cartlens.sources.data_folder import table, table_path, table_paths, tables
from cartlens.sources.scratch import scratch_path


def load_activity_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw log lines into a table partitioned by day and return its rows."""
    lines_path = table_path(data_dir, "user_log_lines")
    return loading.load_activity_log(spark, lines_path, scratch_path(spark, "log"))


def load_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw profile lines into typed rows, mapping unknown age and gender to null."""
    lines_path = table_path(data_dir, "user_info_lines")
    return loading.load_user_profiles(
        spark, lines_path, scratch_path(spark, "profiles")
    )


def load_skip_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw skip list into distinct user IDs."""
    return loading.load_skip_list(spark, table_path(data_dir, "skip_user_lines"))


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column names and types of each delivered log file to detect schema drift."""
    return loading.infer_csv_schema(spark, table_path(data_dir, "user_log_lines"))


def append_log_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the delivered files to the stored log and return row counts per day."""
    lines_path, log_path = table_paths(data_dir, "user_log_lines", "user_log")
    return loading.append_log_deliveries(
        spark, lines_path, scratch_path(spark, "log"), log_path
    )


def compact_log_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest new files, compact the log and return each day's contents and file counts."""
    store = LogStore(spark, scratch_path(spark, "log"))
    store.start_from(table(spark, data_dir, "user_log"))
    store.load_new_files(table_path(data_dir, "user_log_lines"))
    file_counts = compact(store)
    return store.day_contents().join(file_counts, "day_key")


def upsert_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivered profiles and return one row per user with its merge status."""
    lines_path, profiles_path = table_paths(data_dir, "user_info_lines", "user_info")
    return loading.upsert_user_profiles(
        spark, lines_path, scratch_path(spark, "profiles"), profiles_path
    )


def merge_pair_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge sale-day activity into the stored pair features built from all other rows."""
    actions = pair_actions(table(spark, data_dir, "user_log"))
    on_sale_day = F.col("time_stamp").eqNullSafe(SALE_DAY)
    store = PairActivityStore(spark, scratch_path(spark, "activity"))
    store.merge(actions.filter(~on_sale_day), "start")
    store.merge(actions.filter(on_sale_day), SALE_DAY)
    return store.with_status(SALE_DAY)


def log_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the log for missing fields, invalid days or actions, unmatched users and duplicates."""
    return quality.log_quality_report(*tables(spark, data_dir, "user_log", "user_info"))


def input_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit user and pair keys for duplicates, conflicts, overlaps and missing history."""
    inputs = tables(
        spark, data_dir, "user_info", "train_pairs", "test_pairs", "user_log"
    )
    return quality.input_key_audit(*inputs)
