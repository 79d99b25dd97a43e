"""Repeat-buyer scores, refreshed incrementally from new deliveries without rescanning the log.

Four tables are stored under one root directory::

    deliveries  ->  activity  ->  scores
                    profiles  ->

Each table commits batches atomically and checkpoints its progress through its upstream tables, so
a refresh can be interrupted at any point and the next one resumes with only the remaining work.
"""

import itertools
import posixpath
import zlib

from pyspark.ml import Model
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType

from cartlens.analytics.features import look_up_features, pair_actions
from cartlens.ingest.activity_store import PairActivityStore
from cartlens.ingest.log_store import LogStore
from cartlens.ingest.profile_store import ProfileStore
from cartlens.models.repeat_buyers import assemble_features
from cartlens.models.training import score
from cartlens.schemas import PAIRS, build_schema
from cartlens.sources.scratch import materialize, release
from cartlens.sources.versioned import KeyedTable

_SCORES_SCHEMA = build_schema(
    PAIRS,
    features=ArrayType(DoubleType()),
    probability=DoubleType(),
    old_probability=DoubleType(),
    scored_in=IntegerType(),
)


class ScoreStores:
    """One model's scores for a fixed set of pairs, along with the upstream feature tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.deliveries = LogStore(spark, posixpath.join(root, "deliveries"))
        self.activity = PairActivityStore(spark, posixpath.join(root, "activity"))
        self.profiles = ProfileStore(spark, posixpath.join(root, "profiles"))
        # With user_id as the leading key, a refresh reads only the buckets of affected users.
        keys = ["user_id", "row_id"]
        self.scores = KeyedTable(
            spark, posixpath.join(root, "scores"), _SCORES_SCHEMA, keys
        )

    def start_from(
        self, model: Model, pairs: DataFrame, log: DataFrame, profiles: DataFrame
    ) -> None:
        """Bootstrap the feature tables and score the pairs, skipping any completed steps."""
        self.activity.merge(pair_actions(log), "start")
        self.profiles.start_from(profiles)
        if not self.scores.latest().number:
            self._store_scores(model, self._with_features(pairs.select(*PAIRS.names)))

    def refresh(
        self, model: Model, log_files: str | None, profile_files: str | None
    ) -> None:
        """Ingest new files and rescore the rows whose features changed."""
        checkpoint = self.scores.latest().counters
        if not checkpoint:
            raise FileNotFoundError(f"No stored scores at {self.scores.root}")
        if checkpoint["model"] != self._state(model)["model"]:
            raise ValueError(
                f"The scores at {self.scores.root} come from another model"
            )
        if log_files:
            self.deliveries.load_new_files(log_files)
        if profile_files:
            self.profiles.load_new_files(profile_files)
        self._merge_loaded_actions()
        if checkpoint == self._state(model):
            return
        active_users = self.activity.keys_written_after(checkpoint["activity"]).select(
            "user_id"
        )
        affected_users = active_users.union(
            self.profiles.keys_written_after(checkpoint["profiles"])
        )
        affected_pairs = materialize(
            self.scores.read(only=affected_users).selectExpr(
                *PAIRS.names,
                "features AS old_features",
                "probability AS old_probability",
            )
        )
        features_changed = vector_to_array("features") != F.col("old_features")
        self._store_scores(
            model, self._with_features(affected_pairs).filter(features_changed)
        )
        release(affected_pairs)

    def read(self) -> DataFrame:
        """Return each row's features, score and any change from the last refresh with new files."""
        is_latest = F.col("scored_in") == self.scores.latest().number
        is_changed = is_latest & F.col("old_probability").isNotNull()
        old_probability = F.when(is_changed, F.col("old_probability")).otherwise(
            F.col("probability")
        )
        return self.scores.read().select(
            *PAIRS.names,
            "features",
            is_changed.alias("changed"),
            old_probability.alias("old_probability"),
            "probability",
        )

    def _merge_loaded_actions(self) -> None:
        versions_desc = range(self.deliveries.latest().number, 0, -1)
        unmerged = itertools.takewhile(
            lambda v: not self.activity.has(f"load-{v}"), versions_desc
        )
        for version in sorted(unmerged):
            actions = pair_actions(self.deliveries.read_version(version))
            self.activity.merge(actions, f"load-{version}")

    def _with_features(self, pairs: DataFrame) -> DataFrame:
        tables = (
            t.read(only=pairs).select(*t.columns)
            for t in (self.activity, self.profiles)
        )
        return assemble_features(look_up_features(pairs, *tables))

    def _store_scores(self, model: Model, features: DataFrame) -> None:
        version = self.scores.latest().number + 1
        scores = score(model, features).withColumns(
            {"features": vector_to_array("features"), "scored_in": F.lit(version)}
        )
        with self.scores.draft(
            f"scores-{version}", self.scores.needs_full_version()
        ) as pending:
            self.scores.write_changes(pending, scores)
            pending.manifest.counters = self._state(model)

    def _state(self, model: Model) -> dict[str, int]:
        """Return the model UID checksum and current upstream versions that scores depend on."""
        return {
            "model": zlib.crc32(model.uid.encode()),
            "activity": self.activity.latest().number,
            "profiles": self.profiles.latest().number,
        }
