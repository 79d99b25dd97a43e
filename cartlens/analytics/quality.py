"""Data quality checks to run on the inputs before relying on downstream reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.analytics.features import (
    fill_missing_features,
    pair_actions,
    pair_features,
)
from cartlens.functions.days import is_valid_day
from cartlens.functions.predicates import all_not_null
from cartlens.operators.ordering import forward_fill, running_totals
from cartlens.schemas import CLICK, FAVOURITE, FEATURES, PAIR, USER_LOG


def log_quality_report(log: DataFrame, info: DataFrame) -> DataFrame:
    """Count log rows failing each of eleven checks in one scan: ``(check_name, n_rows, share)``."""
    row_checks = {
        **{f"null_{name}": F.col(name).isNull() for name in USER_LOG.names},
        "bad_day": ~is_valid_day(F.col("time_stamp")),
        "unknown_action": ~F.col("action_type").between(CLICK, FAVOURITE),
    }
    row_count = F.col("count")
    per_user = (
        log.groupBy(*USER_LOG.names)
        .count()
        .groupBy("user_id")
        .agg(
            *(
                F.sum(F.when(fails, row_count)).alias(name)
                for name, fails in row_checks.items()
            ),
            F.sum(row_count - 1).alias("repeated_row"),
            F.sum(row_count).alias("all_rows"),
        )
    )
    profiled_users = (
        info.select("user_id").distinct().withColumn("profiled", F.lit(True))
    )
    no_profile = F.when(
        all_not_null("user_id") & F.col("profiled").isNull(), F.col("all_rows")
    )
    checks = [*row_checks, "no_profile", "repeated_row"]
    return (
        per_user.join(profiled_users, "user_id", "left")
        .withColumn("no_profile", no_profile)
        .agg(
            *(
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in [*checks, "all_rows"]
            )
        )
        .unpivot("all_rows", checks, "check_name", "n_rows")
        .select(
            "check_name", "n_rows", F.try_divide("n_rows", "all_rows").alias("share")
        )
    )


def input_key_audit(
    info: DataFrame, train_pairs: DataFrame, test_pairs: DataFrame, log: DataFrame
) -> DataFrame:
    """``(finding, user_id, merchant_id, n_rows)`` for each key that breaks an assumption."""
    user_findings = _profile_findings(info).withColumn(
        "merchant_id", F.lit(None).cast("long")
    )
    findings = _pair_findings(train_pairs, test_pairs, log).unionByName(user_findings)
    return findings.select("finding", *PAIR, "n_rows")


def forward_fill_audit(features: DataFrame) -> DataFrame:
    """Count each feature's nulls before imputation, split by the source a forward fill would use.

    Values counted in ``from_other_user`` would give the model incorrect data about the user.
    """
    source_user = F.struct("user_id")
    fill_sources = features.select(
        "row_id",
        "user_id",
        F.array_compact(F.array(*(F.when(F.isnull(f), f) for f in FEATURES))).alias(
            "gaps"
        ),
        *(F.when(all_not_null(name), source_user).alias(name) for name in FEATURES),
    )
    is_missing = F.array_contains("gaps", F.col("feature"))
    is_same_user = F.expr("(donor.user_id = user_id) IS TRUE")
    return (
        forward_fill(fill_sources, FEATURES)
        .unpivot(["user_id", "gaps"], list(FEATURES), "feature", "donor")
        .groupBy("feature")
        .agg(
            F.count_if(is_missing).alias("gaps"),
            F.count_if(is_missing & is_same_user).alias("from_same_user"),
            F.count_if(is_missing & all_not_null("donor") & ~is_same_user).alias(
                "from_other_user"
            ),
            F.count_if(F.isnull("donor")).alias("left_open"),
        )
    )


def feature_drift(
    train_pairs: DataFrame, scored_pairs: DataFrame, log: DataFrame, info: DataFrame
) -> DataFrame:
    """Measure each feature's distribution drift between ``train_pairs`` and ``scored_pairs``.

    ``distance`` is the exact Kolmogorov-Smirnov statistic: the maximum difference between the two
    cumulative distributions, from 0 to 1.
    """
    splits = ("learned", "scored")
    pairs = train_pairs.selectExpr(*PAIR, "1 AS learned", "0 AS scored").union(
        scored_pairs.selectExpr(*PAIR, "0 AS learned", "1 AS scored")
    )
    features = fill_missing_features(pair_features(pairs, log, info))
    histogram = (
        features.unpivot(list(splits), list(FEATURES), "feature", "value")
        .groupBy("feature", "value")
        .agg(*(F.sum(split).alias(split) for split in splits))
    )
    running_sums = {f"{split}_so_far": F.col(split) for split in splits}
    cumulative = running_totals(histogram, ["value"], running_sums, by=["feature"])
    totals = cumulative.groupBy("feature").agg(
        *(F.sum(s).alias(f"{s}_rows") for s in splits)
    )
    train_cdf, scored_cdf = (
        F.try_divide(f"{split}_so_far", f"{split}_rows") for split in splits
    )
    means = (
        F.expr(f"try_divide(sum(value * {s}), sum({s})) AS {s}_mean") for s in splits
    )
    return (
        cumulative.join(F.broadcast(totals), "feature")
        .groupBy("feature")
        .agg(*means, F.max(F.abs(train_cdf - scored_cdf)).alias("distance"))
    )


def _profile_findings(info: DataFrame) -> DataFrame:
    n_variants = F.count_distinct(F.struct("age_range", "gender"))
    users = (
        info.filter(all_not_null("user_id"))
        .groupBy("user_id")
        .agg(F.count("*").alias("n_rows"), n_variants.alias("variants"))
    )
    finding = _explode_findings(
        repeated_profile=F.col("n_rows") > 1,
        conflicting_profile=F.col("variants") > 1,
    )
    return users.select("user_id", "n_rows", finding)


def _pair_findings(
    train_pairs: DataFrame, test_pairs: DataFrame, log: DataFrame
) -> DataFrame:
    all_pairs = train_pairs.select(
        *PAIR, "label", F.lit(True).alias("in_train")
    ).unionByName(
        test_pairs.select(*PAIR, F.lit(False).alias("in_train")),
        allowMissingColumns=True,
    )
    pair_stats = (
        all_pairs.filter(all_not_null(*PAIR))
        .groupBy(*PAIR)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if("in_train").alias("train_rows"),
            F.count_if(~F.col("in_train")).alias("test_rows"),
            (F.bool_or(F.col("label") == 0) & F.bool_or(F.col("label") == 1)).alias(
                "both_labels"
            ),
        )
    )
    active = (
        pair_actions(log, all_pairs)
        .select(*PAIR)
        .distinct()
        .withColumn("active", F.lit(True))
    )
    finding = _explode_findings(
        repeated_pair=F.greatest("train_rows", "test_rows") > 1,
        conflicting_label=F.col("both_labels"),
        pair_in_both=F.least("train_rows", "test_rows") > 0,
        pair_without_history=F.col("active").isNull(),
    )
    return pair_stats.join(active, list(PAIR), "left").select(*PAIR, "n_rows", finding)


def _explode_findings(**conditions: Column) -> Column:
    """Explode to one row per true condition, with the condition's name as ``finding``."""
    names = F.array(
        *(F.when(condition, name) for name, condition in conditions.items())
    )
    return F.explode(F.array_compact(names)).alias("finding")
