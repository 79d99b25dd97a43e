"""Predict missing gender codes from the categories that users browse."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.functions.predicates import is_known, all_not_null
from cartlens.functions.sampling import SEED, TRAIN, random_split
from cartlens.models.training import (
    binary_label,
    fit,
    repartition_deterministically,
    score,
)
from cartlens.operators.joins import lookup_join
from cartlens.operators.ordering import running_totals
from cartlens.schemas import build_schema
from cartlens.sources.scratch import materialize


def predict_gender(log: DataFrame, user_info: DataFrame, seed: int = SEED) -> DataFrame:
    """Return ``(user_id, gender, split, probability)``: P(gender = 1) for each browsing user.

    Fits a logistic regression on 70% of the users with a known gender. There is one feature per
    category: the square root of its share of the user's log rows. The square root keeps a single
    heavily visited category from dominating.
    """
    group_keys = "user_id", "cat_id"
    visits = materialize(
        log.filter(all_not_null(*group_keys)).groupBy(*group_keys).count()
    )
    categories = index_categories(visits)
    num_categories = categories.count()
    user_visits = (
        lookup_join(visits, categories, ["cat_id"])
        .groupBy("user_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("slot", "count"))).alias("cells"),
            F.sum("count").alias("total"),
        )
    )
    sqrt_shares = F.transform(
        "cells.count", lambda count: F.sqrt(count / F.col("total"))
    )
    known_genders = (
        user_info.filter(is_known("gender"))
        .groupBy("user_id")
        .agg(F.max("gender").alias("gender"))
    )
    split = F.when(
        all_not_null("gender"), random_split(["user_id"], seed=seed)
    ).otherwise("unknown")
    users = materialize(
        user_visits.join(known_genders, "user_id", "left").select(
            "user_id",
            "gender",
            split.alias("split"),
            _sparse_vector(num_categories, F.col("cells.slot"), sqrt_shares).alias(
                "features"
            ),
        )
    )
    examples = users.filter(F.col("split") == TRAIN).withColumn(
        "label", binary_label("gender")
    )
    if examples.isEmpty():
        scored = users.withColumn("probability", F.lit(0.5))
    else:
        regression = LogisticRegression(regParam=0.1, maxIter=30, tol=1e-4)
        scored = score(
            fit(regression, repartition_deterministically(examples, ["user_id"])), users
        )
    return scored.select("user_id", "gender", "split", "probability")


def index_categories(df: DataFrame) -> DataFrame:
    """Return ``(cat_id, slot)``, mapping distinct categories to contiguous zero-based indices."""
    numbered = running_totals(
        df.select("cat_id").distinct(), ["cat_id"], {"place": F.lit(1)}
    )
    return materialize(numbered.selectExpr("cat_id", "int(place - 1) AS slot"))


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse ML vector from sorted indices. A JSON round trip avoids a Python worker."""
    vector_struct = F.struct(
        F.lit(0).alias("type"),
        F.lit(size).alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )
    vector_json = F.to_json(F.struct(vector_struct.alias("vector")))
    return F.from_json(vector_json, build_schema(vector=VectorUDT()))["vector"]
