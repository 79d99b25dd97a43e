"""Compaction of the small files that incremental loads leave in a stored log's day partitions."""

import itertools
import posixpath
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    TimestampType,
)

from cartlens.ingest.log_store import LogStore
from cartlens.schemas import build_schema
from cartlens.sources.scratch import materialize, release
from cartlens.sources.versioned import MERGED, empty_table

TARGET_BYTES = 128 * 2**20

# Rows are assigned to files in contiguous runs of (target bytes / this value) rows: long enough to
# preserve the compression ratio, and short enough to keep file sizes balanced.
_TARGET_BYTES_PER_RUN_ROW = 4096

_FILE_LISTING_SCHEMA = build_schema(
    path=StringType(),
    modificationTime=TimestampType(),
    length=LongType(),
    content=BinaryType(),
    day_key=StringType(),
)
_REPLACED = "replaced"


def compact(log_store: LogStore, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Rewrite only the day partitions that have more files than their size requires.

    All new files are committed by a single rename. Replaced files written by this ``log_store``
    instance are then deleted; those from earlier runs are no longer read and are listed by
    `replaced_folders`. Returns ``(day_key, files_before, bytes_before, files_after)``.
    """
    if target_bytes < 1:
        raise ValueError(f"The target size must be positive, not {target_bytes}")
    active_files = materialize(_list_active_files(log_store))
    stats_before = materialize(
        active_files.groupBy("day_key").agg(
            F.count("*").alias("files_before"),
            F.sum("length").alias("bytes_before"),
            F.min("version").alias("oldest"),
        )
    )
    # Safe to collect: the partition count is bounded by the days in a year.
    partitions = stats_before.withColumn(
        "needed", F.ceil(F.col("bytes_before") / target_bytes)
    ).collect()
    if target_file_counts := {
        p.day_key: p.needed for p in partitions if p.files_before > p.needed
    }:
        live_versions = [
            p.oldest
            for p in partitions
            if p.oldest and p.day_key not in target_file_counts
        ]
        replaced_files = active_files.filter(F.col("day_key").isin(*target_file_counts))
        folder = F.regexp_replace("path", "/[^/]*$", "").alias("folder")
        with log_store.draft(f"compaction-{log_store.latest().number + 1}") as pending:
            _rewrite_partitions(
                log_store,
                target_file_counts,
                target_bytes,
                posixpath.join(pending.path, MERGED),
            )
            log_store.write_side(
                pending, _REPLACED, replaced_files.select(folder).distinct()
            )
            manifest = pending.manifest
            manifest.merged |= {
                f"day_key={day}": manifest.number for day in target_file_counts
            }
            manifest.first_live = min(live_versions, default=manifest.number)
        log_store.remove_own_replaced()
    release(active_files)
    stats_after = (
        _list_active_files(log_store)
        .groupBy("day_key")
        .agg(F.count("*").alias("files_after"))
    )
    return stats_before.drop("oldest").join(materialize(stats_after), "day_key")


def replaced_folders(log_store: LogStore) -> DataFrame:
    """Return each ``folder`` replaced by compaction, including those already deleted.

    Before deleting one, wait for streaming consumers and in-flight readers of the log to catch up.
    """
    return log_store.read_side(_REPLACED, build_schema(folder=StringType()))


def _list_active_files(log_store: LogStore) -> DataFrame:
    """List the active data files without opening them. Compacted files have a null ``version``."""
    listing = empty_table(
        log_store.spark, build_schema(_FILE_LISTING_SCHEMA, version=IntegerType())
    )
    for scan in log_store.scans(_FILE_LISTING_SCHEMA, "binaryFile"):
        # With no input files, binaryFile treats the partition columns as data columns and fails.
        if len(scan._jdf.inputFiles()):
            listing = listing.unionByName(scan, allowMissingColumns=True)
    return listing.drop("content")


def _rewrite_partitions(
    log_store: LogStore, file_counts: Mapping[str, int], target_bytes: int, path: str
) -> None:
    """Rewrite day partitions with one task per output file, so large days do not cause skew."""
    task_offsets = dict(
        zip(file_counts, itertools.accumulate(file_counts.values(), initial=0))
    )
    position_cols = F.hash("_metadata.file_path").alias("_file"), F.col(
        "_metadata.row_index"
    ).alias("_row")
    df = reduce(
        DataFrame.union,
        (
            scan.select(*log_store.schema.names, *position_cols)
            for scan in log_store.scans(log_store.schema)
        ),
    )
    # A row's position in its file distinguishes exact duplicates and is stable across task retries.
    run_index = F.expr(
        f"_file + _row DIV {max(target_bytes // _TARGET_BYTES_PER_RUN_ROW, 1)}"
    )
    task_id = _lookup_by_day(task_offsets) + F.pmod(
        run_index, _lookup_by_day(file_counts)
    )
    (
        df.filter(F.col("day_key").isin(*file_counts))
        .repartitionById(sum(file_counts.values()), task_id.cast("int"))
        .sortWithinPartitions("day_key", "_file", "_row")
        .drop("_file", "_row")
        .write.parquet(path, partitionBy="day_key")
    )


def _lookup_by_day(values_by_day: Mapping[str, int]) -> Column:
    entries = ", ".join(f"'{day}', {value}" for day, value in values_by_day.items())
    return F.expr(f"try_element_at(map({entries}), day_key)")
