"""Random forest model that predicts which of a merchant's new buyers will become repeat buyers."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.analytics.features import fill_missing_features
from cartlens.analytics.labels import filter_labelled
from cartlens.functions.sampling import HOLDOUT, SEED, TRAIN, random_split
from cartlens.models.training import (
    binary_label,
    fit_classifier,
    repartition_deterministically,
    score,
)
from cartlens.operators.ranking import ranking_order, top_k_per_group
from cartlens.schemas import FEATURES, PAIR

NUM_TREES = 200
MAX_DEPTH = 5

# During training, each example stores a bootstrap weight per tree: about 1 KB, read at every level.
_PARTITION_ROWS = 100_000


class _ForestModel(RandomForestClassificationModel):
    """A fitted forest that creates the Python wrappers for its trees lazily.

    PySpark's class creates them eagerly when listing its params, which takes seconds per forest.
    """

    @property
    def trees(self) -> list[DecisionTreeClassificationModel]:
        return super().trees


class _Forest(RandomForestClassifier):
    def _create_model(self, java_model) -> _ForestModel:
        return _ForestModel(java_model)


class HoldoutResult(NamedTuple):
    """A fitted forest, its training rows and the scored holdout rows."""

    forest: RandomForestClassificationModel
    training: DataFrame
    holdout: DataFrame

    def all_rows(self) -> DataFrame:
        """Return every labelled row with its split. Only holdout rows have a score."""
        columns = ["row_id", *PAIR, "label", "split"]
        scored = self.holdout.select(*columns, "probability", "prediction")
        return scored.unionByName(
            self.training.select(*columns), allowMissingColumns=True
        )


def assemble_features(
    features: DataFrame, columns: Sequence[str] = FEATURES
) -> DataFrame:
    """Fill missing values and assemble ``columns`` in order as an unscaled ``features`` vector."""
    assembler = VectorAssembler(inputCols=list(columns), outputCol="features")
    return assembler.transform(fill_missing_features(features))


def train_test_split(
    pairs: DataFrame, train_fraction: float = 0.7, seed: int = SEED
) -> DataFrame:
    """Add ``split``, keeping all rows of a pair in the same split to prevent leakage."""
    return pairs.withColumn("split", random_split(PAIR, train_fraction, seed))


def training_examples(
    features: DataFrame, columns: Sequence[str] = FEATURES
) -> DataFrame:
    """Return a feature table's labelled rows as ``(pair, features, label)``, ready for fitting."""
    examples = assemble_features(filter_labelled(features), columns)
    examples = examples.select("row_id", *PAIR, "features", binary_label())
    return repartition_deterministically(examples, ["row_id"], _PARTITION_ROWS)


def create_forest(
    num_trees: int = NUM_TREES, max_depth: int = MAX_DEPTH, seed: int = SEED
) -> RandomForestClassifier:
    """Create a random forest estimator with Gini impurity and no class weights."""
    # Caching node ids triples the size of each example, and pays off only for deep trees.
    is_deep = max_depth > MAX_DEPTH
    return _Forest(
        numTrees=num_trees,
        maxDepth=max_depth,
        impurity="gini",
        cacheNodeIds=is_deep,
        seed=seed,
    )


def train_forest(
    features: DataFrame, num_trees: int = NUM_TREES, seed: int = SEED
) -> RandomForestClassificationModel:
    """Fit the forest on all labelled rows. If there are none, the model always predicts 0."""
    return fit_classifier(
        create_forest(num_trees, seed=seed), training_examples(features)
    )


def score_pairs(
    forest: RandomForestClassificationModel, features: DataFrame
) -> DataFrame:
    """Replace the ten feature columns with a repeat-purchase ``probability`` and ``prediction``."""
    return score(forest, assemble_features(features)).drop(*FEATURES, "features")


def run_holdout(
    features: DataFrame, num_trees: int = NUM_TREES, seed: int = SEED
) -> HoldoutResult:
    """Train on 70% of the labelled pairs and score the rest."""
    labelled = train_test_split(filter_labelled(features), seed=seed)
    training, holdout = (
        labelled.filter(F.col("split") == split) for split in (TRAIN, HOLDOUT)
    )
    forest = train_forest(training, num_trees, seed)
    return HoldoutResult(forest, training, score_pairs(forest, holdout))


def feature_importances(
    spark: SparkSession, forest: RandomForestClassificationModel
) -> DataFrame:
    """Return ``(feature, importance)``: each feature's share of the forest's impurity decrease."""
    importances = forest.featureImportances.toArray().tolist()
    zipped = F.arrays_zip(
        F.lit(list(FEATURES)).alias("feature"), F.lit(importances).alias("importance")
    )
    return spark.tvf.inline(zipped)


def top_prospects(scores: DataFrame, k: int = 10) -> DataFrame:
    """Return each merchant's top ``k`` users and candidate count. Expects one score per pair."""
    candidate_counts = scores.groupBy("merchant_id").agg(
        F.count("*").alias("candidates")
    )
    by_probability = ranking_order("user_id", "probability")
    return (
        top_k_per_group(scores, ["merchant_id"], by_probability, k, "prospect_rank")
        .join(candidate_counts, "merchant_id")
        .select("merchant_id", "prospect_rank", "user_id", "probability", "candidates")
    )
