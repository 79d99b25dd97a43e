"""Individual steps of the core reports and the feature table, each run on a full table.

Use these to inspect intermediate results when debugging a final output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.analytics import audiences, demographics, features, rankings
from cartlens.functions import predicates
from cartlens.functions.profiles import unknowns_as_null
from cartlens.jobs import exports, prediction, reports
from cartlens.models import repeat_buyers
from cartlens.operators import ordering, ranking
from cartlens.plans.features import LABELLED_INPUTS, UNLABELLED_INPUTS
from cartlens.schemas import PAIR, PROFILE_FEATURES, SALE_DAY
from cartlens.sources.data_folder import table, table_path, table_paths, tables
from cartlens.sources.readers import read_pairs_text
from cartlens.sources.scratch import materialize, scratch_path

_BUYERS_BY_AGE_AND_GENDER = """
    SELECT age_range, gender, count(*) AS num
    FROM (SELECT DISTINCT user_id FROM Tlog WHERE action_type = 2) buyers
    JOIN (SELECT DISTINCT * FROM Tinfo) profiles USING (user_id)
    WHERE age_range BETWEEN 1 AND 8 AND gender IN (0, 1)
    GROUP BY age_range, gender
"""


def sql_over_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct buyers by age range and gender using SQL on the Tlog and Tinfo views."""
    input_paths = table_paths(data_dir, "user_log", "user_info")
    return reports.sql(spark, *input_paths, _BUYERS_BY_AGE_AND_GENDER)


def write_pairs_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the item ranking as ``(key,value)`` lines and read it back."""
    output_path = scratch_path(spark, "ranking")
    top_items = reports.top_items(spark, table_path(data_dir, "user_log"), output_path)
    return read_pairs_text(spark, output_path, top_items.schema)


def write_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the unlabelled pairs' features to CSV without filling nulls and read them back."""
    input_paths = table_paths(data_dir, *UNLABELLED_INPUTS)
    return exports.build_features(
        spark, *input_paths, scratch_path(spark, "features"), fill="none"
    )


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the log columns used for features, renaming ``seller_id`` to ``merchant_id``."""
    return audiences.with_merchant_id(table(spark, data_dir, "user_log")).drop(
        "brand_id"
    )


def filter_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the log to the sale day."""
    return table(spark, data_dir, "user_log").filter(predicates.on_day(SALE_DAY))


def filter_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the log to engagement (non-click) actions."""
    return table(spark, data_dir, "user_log").filter(predicates.is_engagement())


def filter_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the log to purchases."""
    return table(spark, data_dir, "user_log").filter(predicates.is_purchase())


def filter_young(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter profiles to users under 30."""
    return table(spark, data_dir, "user_info").filter(predicates.is_young())


def filter_known_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter profiles to those with a known age range."""
    return table(spark, data_dir, "user_info").filter(predicates.is_known("age_range"))


def filter_known_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter profiles to those with a known gender."""
    return table(spark, data_dir, "user_info").filter(predicates.is_known("gender"))


def unknowns_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the profiles' sentinel values for unknown age and gender with null."""
    return table(spark, data_dir, "user_info").withColumns(unknowns_as_null())


def attach_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each user's age range and gender onto the labelled pairs."""
    return features.attach_profiles(
        *tables(spark, data_dir, "train_pairs", "user_info")
    )


def attach_pair_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the eight activity features onto the labelled pairs."""
    return features.attach_activity(*tables(spark, data_dir, "train_pairs", "user_log"))


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing age and gender values in the labelled pairs."""
    return ordering.forward_fill(attach_profiles(spark, data_dir), PROFILE_FEATURES)


def count_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sale-day engagement per item, before the top-100 limit is applied."""
    return rankings.item_counts(table(spark, data_dir, "user_log"))


def grand_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of items with sale-day engagement and the total engagement count."""
    total = F.zeroifnull(F.sum("count"))
    return count_by_key(spark, data_dir).agg(
        F.count("*").alias("n_rows"), total.alias("total")
    )


def share_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's share of sale-day engagement."""
    counts = count_by_key(spark, data_dir)
    return counts.withColumn(
        "ratio", F.col("count") / ranking.grand_total(counts, "count")
    )


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 merchants by action count, across all days and action types."""
    counts = ranking.count_by_key(table(spark, data_dir, "user_log"), "seller_id")
    return rankings.top_merchants(counts)


def sort_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count profile rows per age code, including invalid codes, in ascending code order."""
    return ranking.count_by_key(table(spark, data_dir, "user_info"), "age_range").sort(
        "age_range"
    )


def distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per buyer and known age range, across the full log."""
    log, profiles = tables(spark, data_dir, "user_log", "user_info")
    return demographics.distinct_buyers(log, profiles, "age_range")


def pair_total_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count item actions per user-merchant pair."""
    return _activity(spark, data_dir, "total_logs")


def pair_unique_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct items per user-merchant pair."""
    return _activity(spark, data_dir, "unique_item_ids")


def pair_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct categories per user-merchant pair."""
    return _activity(spark, data_dir, "categories")


def pair_browse_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct active days per user-merchant pair."""
    return _activity(spark, data_dir, "browse_days")


def pair_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count click, add-to-cart, purchase and favourite actions per user-merchant pair."""
    return _activity(spark, data_dir, *features.ACTION_COUNTS)


def train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a random forest on the full feature file and return feature importances."""
    features_path = scratch_path(spark, "features")
    exports.build_features(
        spark, *table_paths(data_dir, *LABELLED_INPUTS), features_path
    )
    return prediction.train_forest(spark, features_path, scratch_path(spark, "forest"))


def score_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the model's own training pairs, for comparison with holdout scores."""
    inputs = tables(spark, data_dir, *LABELLED_INPUTS)
    train_df = materialize(features.pair_features(*inputs, fill="forward"))
    return repeat_buyers.score_pairs(repeat_buyers.train_forest(train_df), train_df)


def _activity(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    # The optimizer prunes the unselected features and the log columns that only they need.
    return features.pair_activity(table(spark, data_dir, "user_log")).select(
        *PAIR, *names
    )
