"""Shared ``pyspark.ml`` helpers for partitioning training data, fitting and scoring."""

import math
from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.util import HasTrainingSummary
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.sources.scratch import checkpoint

# Each partition sends statistics for every tree node, so small ones are not worth the overhead.
_MIN_PARTITION_ROWS = 2_500
_MAX_PARTITION_ROWS = 500_000
_DEFAULT_PARTITIONS = 8


def binary_label(column: str = "label") -> Column:
    """Return a 0/1 column as ``label``, declaring two classes even if a sample has only one."""
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
    return F.col(column).cast("double").alias("label", metadata=label_metadata)


def repartition_deterministically(
    examples: DataFrame, keys: Sequence[str], max_rows: int = _MAX_PARTITION_ROWS
) -> DataFrame:
    """Repartition and sort the examples deterministically by their unique keys, then checkpoint.

    Bootstrap samples are drawn per partition, so a seed alone does not make a model reproducible.
    Each partition holds at most about ``max_rows`` rows. The examples are counted first, so pass a
    scan or a materialized table.
    """
    row_count = examples.count()
    rows_per_partition = min(
        max(row_count / _DEFAULT_PARTITIONS, _MIN_PARTITION_ROWS), max_rows
    )
    num_partitions = max(math.ceil(row_count / rows_per_partition), 1)
    return checkpoint(
        examples.repartition(num_partitions, *keys).sortWithinPartitions(*keys)
    )


def fit(estimator: Estimator, examples: DataFrame) -> Model:
    """Fit a model and drop its training summary.

    The summary references the session and would be serialized with every scoring task. That fails
    with "Task not serializable" in any session that has used an ``Observation``.
    """
    model = estimator.fit(examples)
    if isinstance(model, HasTrainingSummary):
        model._java_obj.setSummary(examples.sparkSession._jvm.scala.Option.empty())
    return model


def fit_classifier(estimator: Estimator, examples: DataFrame) -> Model:
    """Call `fit` on assembled features. With no examples, the model always predicts label 0."""
    if examples.isEmpty():
        num_features = examples.schema["features"].metadata["ml_attr"]["num_attrs"]
        zero_vector = array_to_vector(F.lit([0.0] * num_features)).alias("features")
        examples = examples.sparkSession.range(0, 1, 1, 1).select(
            zero_vector, binary_label("id")
        )
    return fit(estimator, examples)


def score(classifier: Model, df: DataFrame) -> DataFrame:
    """Add the positive-class ``probability`` and a ``prediction`` of 1 where it exceeds 0.5."""
    output_cols = {
        classifier.rawPredictionCol: "",
        classifier.predictionCol: "",
        classifier.probabilityCol: "probability",
    }
    return (
        classifier.transform(df, output_cols)
        .withColumn("probability", vector_to_array("probability")[1])
        .withColumn("prediction", (F.col("probability") > 0.5).cast("int"))
    )
