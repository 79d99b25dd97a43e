"""Versioned Parquet tables that commit each batch atomically and only once.

A batch is written to a staging directory and committed by a single rename::

    ROOT/version=00000002/part-*.parquet     a full snapshot, or the batch's new or changed rows
    ROOT/version=00000002/_side/NAME/        side table rows committed with the batch
    ROOT/version=00000002/_merged/KEY=X/     all of a partition's rows so far, if compacted
    ROOT/version=00000002/_manifest.json     the batch name and the versions that are still live
    ROOT/_batches/batch=BATCH/2              index from batch name to attempted version

An interrupted write therefore leaves the table unchanged. The latest manifest holds all the state
that readers and writers need, so no step lists the version history. A table supports one writer at
a time. Committed data is immutable, and data written by earlier runs is never deleted.
"""

import json
import posixpath
import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StructType

from cartlens.schemas import build_schema
from cartlens.sources import files
from cartlens.sources.buckets import BUCKET, bucket_by_key, prune_by_bucket
from cartlens.sources.writers import write_table

MERGED = "_merged"
_MANIFEST = "_manifest.json"

# A side table segment is compacted with later segments once they total this many times its rows.
_MERGE_FACTOR = 3


@dataclass
class Manifest:
    """Table metadata as of one version. Version 0 is the table before its first batch.

    Current rows are stored in versions ``first_live`` and later. ``sides`` holds the
    ``[version, row_count]`` of each segment of each side table. ``counters`` persist across batches.
    ``merged`` maps a partition, such as ``day_key=1111``, to the version that last compacted it.
    """

    number: int = 0
    batch: str = ""
    first_live: int = 1
    schema: dict = field(default_factory=dict)
    keys: list[str] = field(default_factory=list)
    sides: dict[str, list[list[int]]] = field(default_factory=dict)
    counters: dict[str, int] = field(default_factory=dict)
    merged: dict[str, int] = field(default_factory=dict)

    @property
    def live(self) -> range:
        """The version of the latest full snapshot, and all later versions."""
        return range(self.first_live, self.number + 1)


@dataclass
class PendingVersion:
    """A staged version that has not been committed yet."""

    path: str
    manifest: Manifest


class VersionedTable:
    """A table where each batch either appends rows or overwrites all of them."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark = spark
        self.root = root
        self.schema = schema
        self.keys: list[str] = []
        self._last_seen = 0
        self._own_versions: list[int] = []

    def latest(self) -> Manifest:
        """Return the latest manifest, using exponential search from the last version seen."""
        step = 1
        while step:
            if files.exists(self.spark, self._path(self._last_seen + step)):
                self._last_seen, step = self._last_seen + step, 2 * step
            else:
                step //= 2
        return self._manifest(self._last_seen)

    def has(self, batch: str) -> bool:
        """Return whether the batch has already been committed."""
        attempts = map(int, files.list_names(self.spark, self._attempts_folder(batch)))
        committed = (v for v in attempts if files.exists(self.spark, self._path(v)))
        return any(self._manifest(version).batch == batch for version in committed)

    def read(self) -> DataFrame:
        """Read the current snapshot. Later batches don't change the returned DataFrame."""
        dfs = (scan.select(*self.schema.names) for scan in self.scans(self.schema))
        return reduce(DataFrame.union, dfs)

    def read_version(self, version: int) -> DataFrame:
        """Read the rows added in a single version."""
        return self._scan([version], self.schema).select(*self.schema.names)

    def scans(
        self, schema: StructType, file_format: str = "parquet"
    ) -> list[DataFrame]:
        """Return scans of appended and compacted data that together cover each live file once."""
        manifest = self.latest()
        appended_df = self._scan(manifest.live, schema, file_format=file_format)
        if not manifest.merged:
            return [appended_df]
        column = next(iter(manifest.merged)).partition("=")[0]
        entries = ", ".join(
            f"'{partition}', {v}" for partition, v in manifest.merged.items()
        )
        compacted_version = F.expr(
            f"try_element_at(map({entries}), concat('{column}=', {column}))"
        )
        paths = [
            posixpath.join(self._path(v), MERGED, partition)
            for partition, v in manifest.merged.items()
        ]
        # Without this option, Spark rejects partitions under different parent directories.
        reader = self.spark.read.options(
            basePath=self.root, ignoreInvalidPartitionPaths=True
        )
        compacted_df = reader.load(paths, file_format, schema)
        return [
            appended_df.filter(F.col("version") > F.zeroifnull(compacted_version)),
            compacted_df,
        ]

    def read_side(
        self, name: str, schema: StructType, only: DataFrame | None = None
    ) -> DataFrame:
        """Read a side table. Rows with no match in ``only`` may be pruned.

        The columns of ``only`` must be the side table's leading columns.
        """
        versions = [version for version, _ in self.latest().sides.get(name, [])]
        df = self._scan(versions, _with_bucket(schema), _side_table_folder(name))
        return (df if only is None else prune_by_bucket(df, only, only.columns)).select(
            *schema.names
        )

    def append(self, df: DataFrame, batch: str) -> None:
        """Append the rows as a new version."""
        with self.draft(batch) as pending:
            df.to(self.schema).write.parquet(pending.path, mode="append")

    def replace(self, df: DataFrame, batch: str) -> None:
        """Overwrite the table with ``df``. Side tables are unchanged."""
        with self.draft(batch, is_full=True) as pending:
            df.to(self.schema).write.parquet(pending.path, mode="append")

    @contextmanager
    def draft(self, batch: str, is_full: bool = False) -> Iterator[PendingVersion]:
        """Yield a pending version to write to, and commit it if the block succeeds."""
        if self.has(batch):
            raise FileExistsError(f"Batch {batch} is already in {self.root}")
        previous = self.latest()
        version = previous.number + 1
        manifest = replace(
            previous,
            number=version,
            batch=batch,
            first_live=version if is_full else previous.first_live,
            schema=self.schema.jsonValue(),
            keys=self.keys,
            merged={} if is_full else previous.merged,
        )
        files.make_folder(
            self.spark, posixpath.join(self._attempts_folder(batch), str(version))
        )
        with files.publishing(
            self.spark, *posixpath.split(self._path(version))
        ) as staging_dir:
            yield PendingVersion(staging_dir, manifest)
            files.write_note(
                self.spark, f"{staging_dir}/{_MANIFEST}", json.dumps(asdict(manifest))
            )
            if files.exists(self.spark, self._path(version)):
                raise FileExistsError(
                    f"Another writer changed {self.root}; run the batch again"
                )
        self._own_versions.append(version)

    def remove_own_replaced(self) -> None:
        """Delete partitions written by this instance that compaction has since superseded."""
        compacted_versions = self.latest().merged
        for version in self._own_versions:
            for parent in self._path(version), posixpath.join(
                self._path(version), MERGED
            ):
                file_system, hadoop_path = files.locate(self.spark, parent)
                for name in files.list_names(self.spark, parent):
                    if version < compacted_versions.get(name, 0):
                        file_system.delete(hadoop_path.suffix(f"/{name}"), True)

    def write_side(
        self, pending: PendingVersion, name: str, df: DataFrame
    ) -> DataFrame:
        """Append rows to a side table in a pending version, and return only those rows as written.

        Small earlier segments are compacted into the new one, so both the segment count and write
        amplification grow only logarithmically with table size.
        """
        path = posixpath.join(pending.path, _side_table_folder(name))
        key = df.columns[0]
        appended_df = write_table(bucket_by_key(df, key), path).drop(BUCKET)
        if row_count := appended_df.count():
            segments = [
                *pending.manifest.sides.get(name, []),
                [pending.manifest.number, row_count],
            ]
            versions, sizes = zip(*segments)
            start = _find_compaction_start(sizes)
            if to_compact := versions[start:-1]:
                existing_df = self._scan(
                    to_compact, df.schema, _side_table_folder(name)
                ).drop("version")
                bucket_by_key(existing_df, key).write.parquet(path, mode="append")
            pending.manifest.sides[name] = [
                *segments[:start],
                [versions[-1], sum(sizes[start:])],
            ]
        return appended_df

    def _path(self, version: int) -> str:
        return posixpath.join(self.root, f"version={version:08d}")

    def _attempts_folder(self, batch: str) -> str:
        if not re.fullmatch(r"[A-Za-z0-9_.-]+", batch):
            raise ValueError(
                f"A batch name has only letters, digits and _.- but got {batch!r}"
            )
        return posixpath.join(self.root, "_batches", f"batch={batch}")

    def _manifest(self, version: int) -> Manifest:
        text = (
            files.read_text_file(self.spark, f"{self._path(version)}/{_MANIFEST}")
            if version
            else "{}"
        )
        return Manifest(**json.loads(text))

    def _scan(
        self,
        versions: Iterable[int],
        schema: StructType,
        subdir: str = "",
        file_format: str = "parquet",
    ) -> DataFrame:
        read_schema = build_schema(schema, version=IntegerType())
        paths = [posixpath.join(self._path(version), subdir) for version in versions]
        if not paths:
            return empty_table(self.spark, read_schema)
        return self.spark.read.load(paths, file_format, read_schema, basePath=self.root)


class KeyedTable(VersionedTable):
    """A merge-on-read table with one row per key, where each batch stores only its changed rows.

    Reads return the latest row for each key. To bound read cost, the next batch writes a full
    snapshot once there are ``max_versions`` live versions.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        keys: Sequence[str],
        max_versions: int = 32,
    ):
        super().__init__(spark, root, schema)
        self.keys = list(keys)
        self.max_versions = max_versions

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Read the current rows. If ``only`` is given, rows whose key is not in it may be pruned.

        ``only`` must contain the first key column; the others are optional.
        """
        live_versions = self.latest().live
        history_df = self._scan(live_versions, _with_bucket(self._stored_schema))
        if only is not None:
            history_df = prune_by_bucket(
                history_df, only, [key for key in self.keys if key in only.columns]
            )
        return self._present(
            self._newest(history_df) if len(live_versions) > 1 else history_df
        )

    def last_changes(self) -> DataFrame:
        """Return the rows upserted by the latest batch, or all rows if it wrote a full snapshot."""
        return self._present(self._scan(self.latest().live[-1:], self._stored_schema))

    def keys_written_after(self, version: int) -> DataFrame:
        """Return the keys written by live versions after ``version``, possibly with duplicates."""
        live_versions = self.latest().live
        later_versions = range(
            max(version + 1, live_versions.start), live_versions.stop
        )
        return self._scan(later_versions, self._stored_schema).select(*self.keys)

    def upsert(
        self, changes_df: DataFrame, batch: str, remove_if: Column | None = None
    ) -> None:
        """Upsert ``changes_df`` (one row per key), deleting keys where ``remove_if`` is true."""
        with self.draft(batch, self.needs_full_version()) as pending:
            self.write_changes(pending, changes_df, remove_if)

    def needs_full_version(self) -> bool:
        """Return whether the next version should compact the live versions into a full snapshot."""
        return len(self.latest().live) >= self.max_versions

    def write_changes(
        self,
        pending: PendingVersion,
        changes_df: DataFrame,
        remove_if: Column | None = None,
    ) -> None:
        """Stage an `upsert`, for callers that also write side tables in the same commit."""
        is_removed = (
            F.lit(False) if remove_if is None else F.coalesce(remove_if, F.lit(False))
        )
        df = changes_df.withColumn("removed", is_removed).to(self._stored_schema)
        if len(pending.manifest.live) == 1:
            if superseded := self.latest().live:
                df = df.withColumn("version", F.lit(pending.manifest.number))
                df = self._newest(
                    self._scan(superseded, self._stored_schema).unionByName(df)
                )
            df = df.filter("NOT removed")
        bucket_by_key(df, self.keys[0]).write.parquet(pending.path, mode="append")

    @property
    def _stored_schema(self) -> StructType:
        return build_schema(self.schema, removed=BooleanType())

    def _newest(self, history_df: DataFrame) -> DataFrame:
        value_cols = [
            name for name in self._stored_schema.names if name not in self.keys
        ]
        return history_df.groupBy(*self.keys).agg(
            *(F.max_by(c, "version").alias(c) for c in value_cols)
        )

    def _present(self, df: DataFrame) -> DataFrame:
        return df.filter("NOT removed").select(*self.schema.names)


def open_table(spark: SparkSession, root: str) -> VersionedTable | None:
    """Open the table at ``root`` from its latest manifest, or return None if there is no table."""
    if files.is_file(spark, root):
        return None
    manifest = VersionedTable(spark, root, StructType()).latest()
    if not manifest.number:
        return None
    schema = StructType.fromJson(manifest.schema)
    keys = manifest.keys
    return (
        KeyedTable(spark, root, schema, keys)
        if keys
        else VersionedTable(spark, root, schema)
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer knows is empty."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*columns).limit(0)


def _find_compaction_start(sizes: Sequence[int]) -> int:
    """Return the index of the oldest segment due for compaction, or the last index if none is."""
    candidates = (
        i for i, size in enumerate(sizes) if _MERGE_FACTOR * size <= sum(sizes[i + 1 :])
    )
    return next(candidates, len(sizes) - 1)


def _with_bucket(schema: StructType) -> StructType:
    return build_schema(schema, **{BUCKET: IntegerType()})


def _side_table_folder(name: str) -> str:
    # Readers of the main table skip directories whose name starts with an underscore.
    return posixpath.join("_side", name)
