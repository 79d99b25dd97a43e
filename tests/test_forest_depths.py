"""A truncated deep random forest is equivalent to a shallower one trained with the same seed."""

import pytest
from pyspark.sql import functions as F

from cartlens.models import selection
from cartlens.models.depths import scores_by_depth
from cartlens.models.repeat_buyers import create_forest, training_examples
from cartlens.models.training import fit_classifier, score
from cartlens.schemas import FEATURES
from tests.support import assert_same_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def features(spark):
    pairs = spark.range(3000).selectExpr(
        "id AS row_id", "id AS user_id", "id % 40 AS merchant_id"
    )
    df = pairs.withColumns(
        {f: F.xxhash64("row_id", F.lit(f)) % 5 * 1.0 for f in FEATURES}
    )
    return df.withColumn(
        "label", F.expr("int(total_logs + browse_days + hash(row_id) % 4 > 3)")
    )


def test_scores_by_depth_match_forests_trained_at_each_depth(features):
    examples = training_examples(features)
    depths = (0, 3, 5, 8)
    forests = {
        depth: fit_classifier(create_forest(20, depth), examples) for depth in depths
    }
    expected = [
        (row.label, depth, row.probability)
        for depth, forest in forests.items()
        for row in score(forest, examples).select("label", "probability").collect()
    ]
    assert_same_rows(
        collect_sorted_rows(scores_by_depth(forests[8], examples, depths)), expected
    )


def test_tuning_fits_one_forest_per_fold_and_tree_count(features, monkeypatch):
    fit_calls = []

    def spy_fit_classifier(forest, examples):
        fit_calls.append((forest.getNumTrees(), forest.getMaxDepth()))
        return fit_classifier(forest, examples)

    monkeypatch.setattr(selection, "fit_classifier", spy_fit_classifier)
    results, _ = selection.tune_forest(features, (2, 3), (1, 2, 4), folds=2)
    assert results.count() == 6 and sorted(fit_calls[:-1]) == [
        (2, 4),
        (2, 4),
        (3, 4),
        (3, 4),
    ]
