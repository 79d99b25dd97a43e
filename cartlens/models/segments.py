"""Segment users by clustering on their distribution of action types."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions.predicates import is_action, all_not_null
from cartlens.functions.sampling import SEED
from cartlens.models.training import fit, repartition_deterministically
from cartlens.schemas import CART, CLICK, FAVOURITE, PURCHASE
from cartlens.sources.scratch import materialize

ACTION_SHARE_COLUMNS = {
    "click_share": CLICK,
    "cart_share": CART,
    "purchase_share": PURCHASE,
    "favourite_share": FAVOURITE,
}


def shopper_segments(
    log: DataFrame, num_segments: int = 4, seed: int = SEED
) -> DataFrame:
    """Return each user's shares of the four action types and their k-means ``segment``."""
    users = materialize(
        log.filter(all_not_null("user_id") & is_action(*ACTION_SHARE_COLUMNS.values()))
        .groupBy("user_id")
        .agg(
            *(
                F.avg(is_action(code).cast("int")).alias(name)
                for name, code in ACTION_SHARE_COLUMNS.items()
            )
        )
    )
    if len(users.select(*ACTION_SHARE_COLUMNS).distinct().take(2)) < 2:
        return users.withColumn("segment", F.lit(0))
    features = VectorAssembler(
        inputCols=list(ACTION_SHARE_COLUMNS), outputCol="features"
    ).transform(users)
    kmeans = KMeans(k=num_segments, seed=seed, predictionCol="segment")
    return (
        fit(kmeans, repartition_deterministically(features, ["user_id"]))
        .transform(features)
        .drop("features")
    )
