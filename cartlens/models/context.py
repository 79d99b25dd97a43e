"""Merchant- and user-level loyalty features that supplement the ten pair features."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.analytics.features import pair_actions
from cartlens.analytics.labels import filter_labelled
from cartlens.functions.days import with_valid_day
from cartlens.functions.predicates import is_purchase, all_not_null
from cartlens.functions.sampling import HOLDOUT, SEED, TRAIN, random_fold
from cartlens.models import repeat_buyers
from cartlens.models.evaluation import area_under_roc
from cartlens.models.training import fit_classifier, score
from cartlens.operators.joins import lookup_join
from cartlens.schemas import FEATURES, PAIR
from cartlens.sources.scratch import materialize

_MERCHANT_FEATURES = ("merchant_buyers", "merchant_return_share")
_USER_FEATURES = ("user_merchants", "user_return_share")
LOYALTY_FEATURES = _MERCHANT_FEATURES + _USER_FEATURES
CONTEXT_FEATURES = (*LOYALTY_FEATURES, "merchant_label_rate")


def attach_loyalty(pairs: DataFrame, log: DataFrame) -> DataFrame:
    """Add each merchant's buyer count and each user's merchant count, defaulting to 0.

    Also add, for each count, the share of those pairs with purchases on more than one valid day.
    """
    purchase_pairs = materialize(
        with_valid_day(pair_actions(log).filter(is_purchase()))
        .groupBy(*PAIR)
        .agg((F.min("day") < F.max("day")).cast("int").alias("returned"))
    )
    merchant_stats, user_stats = (
        purchase_pairs.groupBy(key)
        .agg(F.count("*"), F.avg("returned"))
        .toDF(key, *names)
        for key, names in (
            ("merchant_id", _MERCHANT_FEATURES),
            ("user_id", _USER_FEATURES),
        )
    )
    joined = lookup_join(pairs, merchant_stats, ["merchant_id"], "left")
    joined = lookup_join(joined, user_stats, ["user_id"], "left")
    return joined.fillna(0, LOYALTY_FEATURES).select(*pairs.columns, *LOYALTY_FEATURES)


def attach_label_rate(
    pairs: DataFrame,
    training: DataFrame,
    folds: int = 5,
    prior_rows: int = 20,
    seed: int = SEED,
) -> DataFrame:
    """Add ``merchant_label_rate``: the merchant's positive label rate in ``training``.

    Rates are computed out of fold to prevent target leakage. Each is smoothed towards the global
    rate with a prior weight of ``prior_rows``, which stabilizes merchants with few rows.
    """
    fold = random_fold(PAIR, folds, seed + 1).alias("fold")
    labelled = filter_labelled(training)
    global_rate = labelled.agg(F.zeroifnull(F.avg("label"))).first()[0]
    other_folds = F.array_remove(F.sequence(F.lit(0), F.lit(folds - 1)), F.col("fold"))
    smoothed_rate = (F.sum("positives") + prior_rows * global_rate) / (
        F.sum("rows") + prior_rows
    )
    rates = (
        labelled.filter(all_not_null("merchant_id"))
        .groupBy("merchant_id", fold)
        .agg(F.sum("label").alias("positives"), F.count("*").alias("rows"))
        .withColumn("fold", F.explode(other_folds))
        .groupBy("merchant_id", "fold")
        .agg(smoothed_rate.alias("merchant_label_rate"))
    )
    return (
        lookup_join(
            pairs.select("*", fold), materialize(rates), ["merchant_id", "fold"], "left"
        )
        .fillna(global_rate, ["merchant_label_rate"])
        .select(*pairs.columns, "merchant_label_rate")
    )


def context_feature_gain(
    features: DataFrame, log: DataFrame, seed: int = SEED
) -> DataFrame:
    """Return ``(feature_set, auc)`` for forests with and without context, on the same holdout."""
    df = repeat_buyers.train_test_split(filter_labelled(features), seed=seed)
    is_training, is_holdout = (F.col("split") == split for split in (TRAIN, HOLDOUT))
    df = attach_label_rate(df, df.filter(is_training), seed=seed)
    df = materialize(attach_loyalty(df, log))

    def score_holdout(name: str, columns: tuple[str, ...]) -> DataFrame:
        examples = repeat_buyers.training_examples(df.filter(is_training), columns)
        forest = fit_classifier(repeat_buyers.create_forest(seed=seed), examples)
        scores = score(
            forest, repeat_buyers.assemble_features(df.filter(is_holdout), columns)
        )
        return scores.select(F.lit(name).alias("feature_set"), "label", "probability")

    feature_sets = {"pair": FEATURES, "pair_and_context": FEATURES + CONTEXT_FEATURES}
    scores = reduce(
        DataFrame.union, (score_holdout(*item) for item in feature_sets.items())
    )
    return area_under_roc(scores, "probability", by=["feature_set"])
