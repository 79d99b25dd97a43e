"""Score a random forest at several depths by truncating its trees.

Trees grow level by level, so truncating a deep forest gives the same model as training a shallower
one with the same seed. A single fit therefore covers every depth up to its maximum.
"""

import posixpath
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession

from cartlens.sources.scratch import scratch_path


def scores_by_depth(
    forest: RandomForestClassificationModel, examples: DataFrame, depths: Sequence[int]
) -> DataFrame:
    """Return ``(label, max_depth, probability)``: P(label = 1) for each example at each depth."""
    trees = _load_tree_nodes(examples.sparkSession, forest)
    leaf_probs = {
        depth: [_leaf_probabilities_at_depth(tree, depth) for tree in trees]
        for depth in depths
    }

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = (
                batch["leaves"]
                .flatten()
                .to_numpy()
                .astype(int)
                .reshape(len(batch), -1)
                .T
            )
            for depth, tree_probs in leaf_probs.items():
                negative, positive = sum(
                    p.take(i, axis=0) for p, i in zip(tree_probs, leaves)
                ).T
                yield pa.record_batch(
                    {
                        "label": batch["label"],
                        "max_depth": np.full(len(batch), depth, np.int32),
                        "probability": positive / (negative + positive),
                    }
                )

    unused_cols = forest.rawPredictionCol, forest.predictionCol, forest.probabilityCol
    return (
        forest.transform(
            examples, {forest.leafCol: "leaves", **dict.fromkeys(unused_cols, "")}
        )
        .select("label", vector_to_array("leaves").alias("leaves"))
        .mapInArrow(score_batches, "label double, max_depth int, probability double")
    )


def _load_tree_nodes(
    spark: SparkSession, forest: RandomForestClassificationModel
) -> list[dict[int, Row]]:
    """Load each tree's nodes by id. Only a saved model exposes label counts for internal nodes."""
    path = scratch_path(spark, "forest")
    forest.save(path)
    nodes = spark.read.parquet(posixpath.join(path, "data")).select(
        "treeID", "nodeData.*"
    )
    trees = defaultdict(dict)
    for node in nodes.drop("split").collect():
        trees[node.treeID][node.id] = node
    return [trees[tree_id] for tree_id in sorted(trees)]


def _leaf_probabilities_at_depth(tree: dict[int, Row], depth: int) -> np.ndarray:
    """Return class probabilities per original leaf, left to right, after pruning to ``depth``."""

    def resolve_leaves(node: Row, depth_left: int) -> list[Row]:
        if node.leftChild < 0:
            return [node]
        leaves = resolve_leaves(tree[node.leftChild], depth_left - 1) + resolve_leaves(
            tree[node.rightChild], depth_left - 1
        )
        # Spark prunes any split whose leaves all predict the same label.
        keep_split = depth_left > 0 and len({leaf.prediction for leaf in leaves}) > 1
        return leaves if keep_split else [node] * len(leaves)

    counts = np.array([leaf.impurityStats for leaf in resolve_leaves(tree[0], depth)])
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
