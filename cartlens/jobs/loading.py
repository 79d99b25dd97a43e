"""Jobs that ingest delivered files and update the stored tables. All are safe to rerun."""

import logging
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

from cartlens.analytics.features import pair_actions
from cartlens.ingest import compaction, headers
from cartlens.ingest.activity_store import PairActivityStore
from cartlens.ingest.log_store import LogStore
from cartlens.ingest.parsing import parse_profile_lines, parse_skip_list
from cartlens.ingest.profile_store import ProfileStore
from cartlens.schemas import USER_INFO
from cartlens.sources import files
from cartlens.sources.readers import (
    read_deliveries,
    read_log,
    read_log_inferred,
    read_profiles,
    read_text,
)
from cartlens.sources.writers import write_csv, write_summary, write_table

logger = logging.getLogger(__name__)

_MAX_WARNINGS_SHOWN = 20


def load_activity_log(spark: SparkSession, deliveries: str, store: str) -> DataFrame:
    """Load delivered log files into a day-partitioned store, and quarantine malformed lines."""
    log_store = LogStore(spark, store)
    log_store.load_new_files(deliveries)
    return log_store.typed_lines()


def load_log_inferred(
    spark: SparkSession, csv: str, report: str | None = None
) -> DataFrame:
    """Read a log CSV with a header using schema inference, and report the inferred column types.

    The types are logged, and also written as a summary to the ``report`` directory if one is given.
    """
    if report:
        files.require_empty_folder(spark, report)
    log, inferred_schema = read_log_inferred(spark, csv)
    column_types = {
        field.name: field.dataType.simpleString() for field in inferred_schema
    }
    logger.info("Inferred types: %s", column_types)
    if report:
        write_summary(spark, report, {"inferred_types": column_types})
    return log


def append_log_deliveries(
    spark: SparkSession, deliveries: str, store: str, starting_log: str | None = None
) -> DataFrame:
    """Append new files to the stored log, and return its row counts per day."""
    log_store = LogStore(spark, store)
    if starting_log:
        log_store.start_from(read_log(spark, starting_log))
    log_store.load_new_files(deliveries)
    return log_store.day_counts()


def compact_log_store(
    spark: SparkSession, store: str, target_bytes: int = compaction.TARGET_BYTES
) -> DataFrame:
    """Compact a stored log's small files, and return each day's file counts before and after.

    Replaced files are no longer read but remain on disk; see `replaced_log_folders`.
    """
    return compaction.compact(_open_existing_log(spark, store), target_bytes)


def replaced_log_folders(
    spark: SparkSession, store: str, output: str | None = None
) -> DataFrame:
    """List the stored log's folders that were replaced by compaction, for manual cleanup."""
    folders = compaction.replaced_folders(_open_existing_log(spark, store))
    return write_csv(folders, output) if output else folders


def load_user_profiles(spark: SparkSession, deliveries: str, output: str) -> DataFrame:
    """Write delivered profile CSVs as a typed table, and report files with an unexpected header.

    The report is written as Parquet to ``_reports/unexpected_headers`` under the output directory.
    """
    lines = read_deliveries(spark, deliveries)
    parsed = parse_profile_lines(lines).select("line_id", *USER_INFO.names, "damaged")
    profiles = write_table(parsed, output)
    report_path = posixpath.join(output, "_reports", "unexpected_headers")
    header_mismatches = write_table(
        headers.unexpected_headers(lines, USER_INFO), report_path
    )
    for file_name, header in header_mismatches.take(_MAX_WARNINGS_SHOWN):
        logger.warning(
            "%s has the header %s; see %s for all such files",
            file_name,
            header,
            report_path,
        )
    return profiles


def load_skip_list(
    spark: SparkSession, lines: str, output: str | None = None
) -> DataFrame:
    """Parse a text file with one user id per line into a table of valid, deduplicated ids."""
    users = parse_skip_list(read_text(spark, lines))
    return write_table(users, output) if output else users


def infer_csv_schema(spark: SparkSession, deliveries: str) -> DataFrame:
    """Infer the column names and types of each delivered CSV file."""
    return headers.infer_csv_schema(read_deliveries(spark, deliveries))


def upsert_user_profiles(
    spark: SparkSession,
    deliveries: str,
    store: str,
    starting_profiles: str | None = None,
    batch: str | None = None,
) -> DataFrame:
    """Upsert delivered profiles into the stored table, keeping one row per user.

    Reapplying the same deliveries is idempotent. Pass a ``batch`` name to skip the batch even when
    it is replayed after newer deliveries.
    """
    lines = read_deliveries(spark, deliveries)
    profile_store = ProfileStore(spark, store)
    if starting_profiles:
        profile_store.start_from(read_profiles(spark, starting_profiles))
    batch = batch or uuid.uuid4().hex
    profile_store.merge(lines, batch)
    return profile_store.with_status(batch)


def merge_pair_activity(
    spark: SparkSession, new_log: str, store: str, batch: str
) -> DataFrame:
    """Merge new log rows into the stored pair features. Each batch name is merged only once."""
    activity_store = PairActivityStore(spark, store)
    activity_store.merge(pair_actions(read_log(spark, new_log)), batch)
    return activity_store.with_status(batch)


def _open_existing_log(spark: SparkSession, store: str) -> LogStore:
    log_store = LogStore(spark, store)
    if log_store.latest().schema != log_store.schema.jsonValue():
        raise FileNotFoundError(f"No stored log at {store}")
    return log_store
