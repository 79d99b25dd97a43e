"""The stored profile table, with exactly one row per user."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.analytics.audiences import one_profile_per_user
from cartlens.ingest.parsing import parse_profile_lines
from cartlens.ingest.tracked import TrackedTable
from cartlens.schemas import DELIVERED_LINES, FILE_NAMES, PROFILE_FEATURES, USER_INFO
from cartlens.sources.readers import number_in_file_order, read_new_deliveries
from cartlens.sources.scratch import materialize, release


class ProfileStore(TrackedTable):
    """Profile table keyed by user. A merge writes only new or changed profiles."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, USER_INFO, ["user_id"])

    def start_from(self, profiles: DataFrame) -> None:
        """Bootstrap a new store from a profile export, deduplicating by user."""
        if not self.latest().number:
            tracking_cols = self.tracking("start", is_new=F.lit(True))
            self.upsert(
                one_profile_per_user(profiles).withColumns(tracking_cols), "start"
            )

    def merge(self, lines: DataFrame, batch: str) -> None:
        """Upsert delivered lines. Each user's last line overwrites both values, even with nulls."""
        if not self.has(batch):
            self.upsert(
                self._changes(parse_profile_lines(lines), self.read(), batch), batch
            )

    def load_new_files(self, deliveries: str) -> None:
        """Merge files that are not yet recorded as loaded, and quarantine their malformed lines.

        Skipping loaded files prevents a redelivered file from overwriting newer data.
        """
        for lines in read_new_deliveries(
            self.spark, deliveries, self.read_side("files", FILE_NAMES)
        ):
            if lines.isEmpty():
                continue
            if "line_id" not in lines.columns:
                lines = number_in_file_order(lines, "line_id")
            parsed = materialize(parse_profile_lines(lines))
            batch = f"files-{self.latest().number + 1}"
            with self.draft(batch, self.needs_full_version()) as pending:
                self.write_changes(
                    pending, self._changes(parsed, self.read(only=parsed), batch)
                )
                self.write_side(
                    pending, "quarantine", parsed.filter("damaged").to(DELIVERED_LINES)
                )
                self.write_side(pending, "files", lines.select("file_name").distinct())
            release(lines, parsed)

    def quarantine(self) -> DataFrame:
        """Return ``(line_id, file_name, raw_line)`` for lines quarantined by `load_new_files`."""
        return self.read_side("quarantine", DELIVERED_LINES)

    def _changes(self, updates: DataFrame, stored: DataFrame, batch: str) -> DataFrame:
        latest = (
            updates.groupBy("user_id")
            .agg(*(F.max_by(name, "line_id").alias(name) for name in PROFILE_FEATURES))
            .dropna(subset="user_id")
        )
        profile = F.struct(*PROFILE_FEATURES)
        return (
            latest.join(
                stored.select("user_id", profile.alias("stored")), "user_id", "left"
            )
            .filter(~profile.eqNullSafe(F.col("stored")))
            .withColumns(self.tracking(batch, is_new=F.col("stored").isNull()))
        )
