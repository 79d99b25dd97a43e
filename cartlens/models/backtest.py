"""Walk-forward backtest of the repeat-buyer random forest, trained as of each month's start."""

import calendar
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.analytics.features import attach_profiles
from cartlens.analytics.loyalty import past_new_buyers
from cartlens.functions.days import days_before, parse_day
from cartlens.functions.sampling import SEED
from cartlens.models.evaluation import area_under_roc
from cartlens.models.repeat_buyers import score_pairs, train_forest
from cartlens.schemas import PAIR
from cartlens.sources.scratch import materialize, replace_materialized

TEST_MONTHS = (7, 8, 9)
HORIZON = 30


def backtest(
    activity_log: DataFrame,
    user_info: DataFrame,
    months: Sequence[int] = TEST_MONTHS,
    horizon: int = HORIZON,
    seed: int = SEED,
) -> DataFrame:
    """Score each month's new buyers and label whether they bought again within ``horizon`` days.

    Each month gets its own random forest, trained on the ``n_train`` pairs whose label window
    closed before that month. Choose months whose horizon ends within the log, or late buyers'
    labels are right-censored and they appear to be non-repeat buyers.
    """
    if not months or horizon < 1:
        raise ValueError("A backtest needs a month, and a horizon of a day or more")
    month_starts = {month: f"{month:02d}01" for month in months}
    last_start = max(map(parse_day, month_starts.values()))
    cutoff = (
        f"{last_start:%m}{calendar.monthrange(last_start.year, last_start.month)[1]}"
    )
    buyers = materialize(past_new_buyers(activity_log, cutoff, horizon))
    # Training arranges examples by row_id, so the forest is reproducible for a given seed.
    keyed_buyers = buyers.withColumn("row_id", F.xxhash64(*PAIR))
    buyers = replace_materialized(buyers, attach_profiles(keyed_buyers, user_info))
    first_day = F.col("first_purchase_day")

    def score_month(month: int) -> DataFrame:
        train_cutoff = min(
            days_before(month_starts[month], horizon), default=month_starts[month]
        )
        train_df = buyers.filter(first_day < train_cutoff)
        test_df = buyers.filter(first_day.startswith(f"{month:02d}"))
        return score_pairs(train_forest(train_df, seed=seed), test_df).select(
            *PAIR,
            F.lit(month).alias("test_month"),
            F.lit(train_df.count()).cast("long").alias("n_train"),
            "label",
            "probability",
        )

    return reduce(DataFrame.union, map(score_month, month_starts))


def evaluate_by_month(scores: DataFrame) -> DataFrame:
    """Compute the pair count, accuracy and ROC AUC for each month of a `backtest`."""
    is_correct = (F.col("probability") > 0.5) == (F.col("label") == 1)
    metrics = scores.groupBy("test_month", "n_train").agg(
        F.count("*").alias("n_pairs"), F.avg(is_correct.cast("int")).alias("accuracy")
    )
    return metrics.join(
        area_under_roc(scores, "probability", by=["test_month"]), "test_month"
    )
