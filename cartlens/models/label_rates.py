"""Out-of-fold target encoding: each merchant's repeat rate among labelled buyers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.analytics.labels import filter_labelled
from cartlens.operators.joins import lookup_join
from cartlens.schemas import PAIRS
from cartlens.sources.scratch import materialize


def merchant_label_rates(
    train: DataFrame, test: DataFrame, folds: int = 5, smoothing: int = 20
) -> DataFrame:
    """Union both tables and add the merchant's labelled count, repeat count and smoothed rate.

    Training rows are assigned to folds by user and use only labels from other folds, so a user's
    own labels never leak. Test rows use all labels. Each rate is smoothed towards the global repeat
    rate of those labels with a prior weight of ``smoothing``, and is null if there are none.
    """
    if folds < 2 or smoothing < 0:
        raise ValueError(
            "Rates need two or more folds, and a smoothing that is not negative"
        )
    fold = F.pmod(F.zeroifnull("user_id"), F.lit(folds)).cast("int")
    count_filters = {"n_pairs": F.lit(True), "repeaters": F.col("label") == 1}

    def count_out_of_fold(condition: Column) -> Column:
        """Return an array of each fold's out-of-fold count, followed by the total for test rows."""
        return F.array(*(F.count_if(condition & (fold != i)) for i in range(folds + 1)))

    counts = (
        count_out_of_fold(condition).alias(name)
        for name, condition in count_filters.items()
    )
    merchant_counts = materialize(
        filter_labelled(train).groupBy("merchant_id").agg(*counts)
    )
    prior_exprs = (
        f"try_divide(sum(repeaters[{n}]), sum(n_pairs[{n}]))" for n in range(folds + 1)
    )
    priors = merchant_counts.agg(F.array(*map(F.expr, prior_exprs))).scalar()

    pairs = train.select(
        F.lit("train").alias("source"), *PAIRS.names, fold.alias("fold")
    ).union(test.select(F.lit("test"), *PAIRS.names, F.lit(None)))
    fold_index = F.coalesce("fold", F.lit(folds))
    smoothed_count = F.col("repeaters") + smoothing * F.get(priors, fold_index)
    return (
        lookup_join(pairs, merchant_counts, ["merchant_id"], "left")
        .select(
            *pairs.columns,
            *(
                F.zeroifnull(F.get(name, fold_index)).alias(name)
                for name in count_filters
            ),
        )
        .withColumn(
            "merchant_rate", F.try_divide(smoothed_count, F.col("n_pairs") + smoothing)
        )
    )
