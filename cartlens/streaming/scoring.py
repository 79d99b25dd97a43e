"""Streaming inference on new user-merchant pairs with a fitted repeat-buyer model."""

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType

from cartlens.analytics.audiences import one_profile_per_user
from cartlens.analytics.features import look_up_features, pair_activity
from cartlens.models.repeat_buyers import score_pairs
from cartlens.schemas import PAIR, PAIRS, build_schema
from cartlens.sources.buckets import bucket_by_key, prune_by_bucket
from cartlens.sources.scratch import materialize
from cartlens.sources.versioned import VersionedTable
from cartlens.streaming.live_table import LiveTable


class FeatureIndex:
    """Precomputed activity and profiles, bucketed so a batch reads and shuffles only what it needs."""

    def __init__(self, log_df: DataFrame, user_info_df: DataFrame):
        self._activity = materialize(bucket_by_key(pair_activity(log_df), "user_id"))
        self._profiles = materialize(
            bucket_by_key(one_profile_per_user(user_info_df), "user_id")
        )

    def look_up(self, pairs_df: DataFrame) -> DataFrame:
        """Return each row of ``pairs_df`` with its ten features."""
        activity_df = prune_by_bucket(self._activity, pairs_df, PAIR)
        return look_up_features(
            pairs_df,
            activity_df,
            prune_by_bucket(self._profiles, pairs_df, ["user_id"]),
        )


def live_scores(
    pairs_df: DataFrame,
    model: RandomForestClassificationModel,
    log_df: DataFrame,
    user_info_df: DataFrame,
    output_path: str,
) -> LiveTable:
    """Predict the probability of a repeat purchase for each incoming row.

    No values are imputed from other rows, so a score does not depend on its micro-batch.
    """
    feature_index = FeatureIndex(log_df, user_info_df)
    table = VersionedTable(
        pairs_df.sparkSession,
        output_path,
        build_schema(PAIRS, probability=DoubleType()),
    )

    def write_batch(batch_df: DataFrame, batch: str) -> None:
        table.append(score_pairs(model, feature_index.look_up(batch_df)), batch)

    return LiveTable(table, pairs_df, "append", write_batch)
