"""Predict each merchant's sale-day purchases from activity before that day."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions.days import parse_day, with_valid_day
from cartlens.functions.predicates import is_action, is_purchase, on_day, all_not_null
from cartlens.functions.sampling import SEED, TRAIN, random_split
from cartlens.models.training import fit, repartition_deterministically
from cartlens.schemas import CART, CLICK, FAVOURITE, SALE_DAY
from cartlens.sources.scratch import materialize


def predict_sale_day_purchases(
    log: DataFrame, day: str = SALE_DAY, seed: int = SEED
) -> DataFrame:
    """Return ``(seller_id, purchases, split, predicted)`` for each merchant active before ``day``.

    Fits a Huber regression on log-transformed counts, using 70% of the merchants. Labels are not
    clipped, but the loss limits the influence of outliers, so a spike of fake orders at one
    merchant has little effect on the predictions for the others.
    """
    days_before = F.datediff(F.lit(parse_day(day)), "day")
    is_before_sale = days_before > 0
    feature_filters = {
        "actions": is_before_sale,
        "actions_30d": days_before.between(1, 30),
        "actions_7d": days_before.between(1, 7),
        "clicks": is_before_sale & is_action(CLICK),
        "saves": is_before_sale & is_action(CART, FAVOURITE),
        "earlier_purchases": is_before_sale & is_purchase(),
    }
    merchants = materialize(
        with_valid_day(
            log.filter(all_not_null("seller_id") & (F.col("time_stamp") <= day))
        )
        .groupBy("seller_id")
        .agg(
            F.count_if(on_day(day) & is_purchase()).alias("purchases"),
            *(
                F.log1p(F.count_if(cond)).alias(name)
                for name, cond in feature_filters.items()
            ),
        )
        .filter("actions > 0")
        .withColumn("split", random_split(["seller_id"], seed=seed))
    )
    merchants = VectorAssembler(
        inputCols=list(feature_filters), outputCol="features"
    ).transform(merchants)
    training = merchants.filter(F.col("split") == TRAIN)
    if training.filter("purchases > 0").isEmpty():
        predictions = merchants.withColumn("prediction", F.lit(0.0))
    else:
        regression = LinearRegression(
            loss="huber", epsilon=2.0, regParam=0.001, tol=1e-6
        )
        examples = repartition_deterministically(
            training.withColumn("label", F.log1p("purchases")), ["seller_id"]
        )
        predictions = fit(regression, examples).transform(merchants)
    predicted_count = F.expm1(F.greatest("prediction", F.lit(0.0))).alias("predicted")
    return predictions.select("seller_id", "purchases", "split", predicted_count)
