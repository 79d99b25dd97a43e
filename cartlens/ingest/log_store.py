"""Day-partitioned store for the typed activity log, with quarantine and loaded-file tracking."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType

from cartlens import schemas
from cartlens.functions.days import day_key
from cartlens.functions.predicates import is_purchase
from cartlens.ingest.parsing import parse_log_lines
from cartlens.sources.readers import (
    FILES_PER_BATCH,
    number_in_file_order,
    read_new_deliveries,
)
from cartlens.sources.scratch import release
from cartlens.sources.versioned import PendingVersion, VersionedTable

_STORED_SCHEMA = schemas.build_schema(
    schemas.USER_LOG,
    line_id=LongType(),
    file_name=StringType(),
    damaged=BooleanType(),
    raw_line=StringType(),
    day_key=StringType(),
)
_INITIAL_BATCH = "start"


class LogStore(VersionedTable):
    """Append-only log. Each load commits its rows, malformed lines and file names atomically.

    Rows, including late arrivals, are partitioned into ``day_key=MMdd`` or ``day_key=unknown``.
    Loaded files can also be read as plain Parquet from the root, so it can be a streaming source.
    Compacted files are hidden from such readers, so they never see a row twice.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, _STORED_SCHEMA)

    def start_from(self, log: DataFrame) -> None:
        """Bootstrap the store from a typed log, unless it has already been bootstrapped."""
        if not self.has(_INITIAL_BATCH):
            with self.draft(_INITIAL_BATCH) as pending:
                self._write_by_day(pending, log.withColumn("damaged", F.lit(False)))

    def load_new_files(
        self, deliveries: str, files_per_batch: int = FILES_PER_BATCH
    ) -> None:
        """Append the lines of all delivered files that are not yet recorded as loaded."""
        for lines in read_new_deliveries(
            self.spark, deliveries, self.loaded_files(), files_per_batch
        ):
            if not lines.isEmpty():
                self.add_lines(lines, f"files-{self.latest().number + 1}")

    def add_lines(self, lines: DataFrame, batch: str) -> None:
        """Append a batch of lines. Malformed lines are stored partially parsed and quarantined.

        Lines from text files get sequential ids above the store's ``line_id`` high-water mark,
        so their ids are unique within the store and stable if the batch is retried.
        """
        with self.draft(batch) as pending:
            if "line_id" in lines.columns:
                self._write_lines(pending, lines)
            else:
                next_line_id = pending.manifest.counters.get("line_id", 0) + 1
                numbered_lines = number_in_file_order(lines, "line_id", next_line_id)
                self._write_lines(pending, numbered_lines)
                release(numbered_lines)

    def read_day(self, day: str) -> DataFrame:
        """Read one day's rows, using partition pruning to skip all other days."""
        return self.read().filter(F.col("day_key") == day)

    def typed_lines(self) -> DataFrame:
        """Return ``line_id``, the log columns and ``damaged`` for all stored rows."""
        return self.read().select("line_id", *schemas.USER_LOG.names, "damaged")

    def quarantine(self) -> DataFrame:
        """Return ``(line_id, file_name, raw_line)`` for every malformed line."""
        return self.read_side("quarantine", schemas.DELIVERED_LINES)

    def loaded_files(self) -> DataFrame:
        """Return the ``file_name`` of every loaded file."""
        return self.read_side("files", schemas.FILE_NAMES).distinct()

    def day_counts(self) -> DataFrame:
        """Count the bootstrapped, appended and total rows in each day partition."""
        return (
            self.read()
            .groupBy("day_key")
            .agg(
                F.count_if(F.col("file_name").isNull()).alias("old_rows"),
                F.count("file_name").alias("added_rows"),
                F.count("*").alias("total_rows"),
            )
        )

    def day_contents(self) -> DataFrame:
        """Count the rows, purchases, distinct users and distinct items in each day partition."""
        return (
            self.read()
            .groupBy("day_key")
            .agg(
                F.count("*").alias("n_rows"),
                F.count_if(is_purchase()).alias("purchases"),
                F.count_distinct("user_id").alias("users"),
                F.count_distinct("item_id").alias("items"),
            )
        )

    def _write_lines(self, pending: PendingVersion, lines: DataFrame) -> None:
        # Keep the raw text of malformed rows so they can be quarantined without parsing again.
        parsed = parse_log_lines(lines).withColumn(
            "raw_line", F.expr("IF(damaged, raw_line, NULL)")
        )
        self._write_by_day(pending, parsed)
        malformed = (
            self.spark.read.schema(self.schema).parquet(pending.path).filter("damaged")
        )
        self.write_side(pending, "quarantine", malformed.to(schemas.DELIVERED_LINES))
        self.write_side(pending, "files", lines.select("file_name").distinct())
        counters = pending.manifest.counters
        max_line_id = lines.agg(F.max("line_id")).first()[0]
        counters["line_id"] = max(counters.get("line_id", 0), max_line_id or 0)

    def _write_by_day(self, pending: PendingVersion, df: DataFrame) -> None:
        keyed = df.withColumn("day_key", day_key(F.col("time_stamp")))
        # Rebalance so a low-volume day gets one file and the skewed sale day is split across tasks.
        rebalanced = keyed.to(self.schema).hint("rebalance", "day_key")
        rebalanced.write.parquet(pending.path, mode="append", partitionBy="day_key")
