"""Incrementally updated store of activity features for user-merchant pairs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from cartlens.analytics.features import DISTINCT_COUNTS, activity_count_exprs
from cartlens.ingest.tracked import TrackedTable
from cartlens.operators.distinct import distinct_values_by
from cartlens.schemas import ACTIVITY_FEATURES, PAIR, build_schema

_FEATURES_SCHEMA = build_schema(
    **dict.fromkeys([*PAIR, *ACTIVITY_FEATURES], LongType())
)
_SEEN_VALUES_TABLE = "seen_values"


class PairActivityStore(TrackedTable):
    """Table of the eight activity features per pair. A merge reads only the store and new actions.

    To keep distinct counts exact, a side table holds one row for each item, category and day seen
    for a pair. Storing rows rather than a set per pair spreads a skewed pair across many tasks.
    Both tables are bucketed by user, so a small batch scans only a fraction of them.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, _FEATURES_SCHEMA, PAIR)

    def merge(self, actions: DataFrame, batch: str) -> None:
        """Merge a batch of `pair_actions`, skipping it if the batch name is already committed."""
        if self.has(batch):
            return
        with self.draft(batch, self.needs_full_version()) as pending:
            new_values = self.write_side(
                pending, _SEEN_VALUES_TABLE, self._unseen_values(actions)
            )
            distinct_deltas = new_values.groupBy(*PAIR).agg(
                *(
                    F.nullifzero(F.count(c)).alias(name)
                    for name, c in DISTINCT_COUNTS.items()
                )
            )
            count_deltas = actions.groupBy(*PAIR).agg(
                *(expr.alias(name) for name, expr in activity_count_exprs().items())
            )
            deltas = count_deltas.join(distinct_deltas, list(PAIR), "left")
            self.write_changes(
                pending, self._added_to_stored(deltas, self.read(only=actions), batch)
            )

    def _unseen_values(self, actions: DataFrame) -> DataFrame:
        """Return a row per pair and new item, category or day; the other two columns are null."""
        values = distinct_values_by(actions, PAIR, list(DISTINCT_COUNTS.values()))
        seen = self.read_side(
            _SEEN_VALUES_TABLE, values.schema, only=actions.select(*PAIR)
        )
        return values.join(
            seen, [values[c].eqNullSafe(seen[c]) for c in seen.columns], "left_anti"
        )

    def _added_to_stored(
        self, deltas: DataFrame, stored: DataFrame, batch: str
    ) -> DataFrame:
        previous = F.col("before")
        # A feature stays null only if it is null in both the store and the batch.
        totals = {
            f: F.coalesce(F.col(f) + previous[f], f, previous[f])
            for f in ACTIVITY_FEATURES
        }
        stored_features = stored.select(
            *PAIR, F.struct(*ACTIVITY_FEATURES).alias("before")
        )
        tracking_cols = self.tracking(batch, is_new=previous.isNull())
        return deltas.join(stored_features, list(PAIR), "left").withColumns(
            totals | tracking_cols
        )
