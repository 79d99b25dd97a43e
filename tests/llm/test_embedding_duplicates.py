"""Test cover tree invariants and check traversal results against brute-force comparison."""

import math
from itertools import combinations_with_replacement

import numpy as np
import pytest

from cartlens.llm import queries
from cartlens.llm.cover_tree import (
    DISTANCE_TOLERANCE,
    CoverTree,
    merge_join_results,
    join,
    linked_nodes,
)
from cartlens.llm.embedding_duplicates import embedding_groups
from tests.llm.corpora import (
    assert_matches_reference_sql,
    brute_force_components,
    smallest_id,
)
from tests.support import assert_same_rows, make_df, collect_sorted_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def generate_clustered_vectors(
    seed: int, count: int, num_clusters: int, spread: float
) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(num_clusters, 5))[rng.integers(num_clusters, size=count)]
    vectors = centres + spread * rng.normal(size=centres.shape)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def build_cover_tree(vectors: np.ndarray) -> CoverTree:
    return CoverTree.build(np.arange(len(vectors)), vectors, np.ones(len(vectors), int))


def are_linked(one: tuple, other: tuple) -> bool:
    (_, a, label), (_, b, other_label) = one, other
    if (
        label is None
        or label != other_label
        or not a
        or not b
        or len(a) != len(b)
        or None in a + b
    ):
        return False
    norms = math.hypot(*a), math.hypot(*b)
    return (
        all(norms) and sum(x / norms[0] * (y / norms[1]) for x, y in zip(a, b)) >= 0.98
    )


def test_tree_levels_are_nested_and_radii_halve():
    tree = build_cover_tree(generate_clustered_vectors(1, 300, 6, 0.2))
    for node in np.flatnonzero(tree.size > 1):
        children = tree.children_of(np.array([node]))
        points = tree.points_of(np.array([node]))
        distances = np.linalg.norm(
            tree.vectors[points] - tree.vectors[tree.centre[node]], axis=1
        )
        assert distances.max() == pytest.approx(tree.radius[node])
        assert tree.points_of(children).tolist() == points.tolist()
        assert tree.radius[children].max() <= tree.radius[node] / 2 + DISTANCE_TOLERANCE


@pytest.mark.parametrize("threshold", [0.5, 0.98, 0.999])
def test_traversal_yields_each_similar_pair_once(threshold):
    vectors = generate_clustered_vectors(2, 400, 6, 0.15)
    left = build_cover_tree(vectors[:250])
    right = build_cover_tree(np.vstack([vectors[200:], vectors[-3:]]))
    pair_counts = np.zeros((len(left.ids), len(right.ids)), int)
    for left_nodes, right_nodes, linked in linked_nodes(left, right, threshold):
        for row, column in np.argwhere(linked):
            pair_counts[
                np.ix_(
                    left.points_of(left_nodes[[row]]),
                    right.points_of(right_nodes[[column]]),
                )
            ] += 1
    np.testing.assert_array_equal(
        pair_counts, left.vectors @ right.vectors.T >= threshold
    )


def test_tight_clusters_match_without_enumerating_pairs():
    tree = build_cover_tree(generate_clustered_vectors(3, 2000, 4, 0.005))
    assert sum(linked.sum() for *_, linked in linked_nodes(tree, tree, 0.98)) < 20


def test_merged_cell_joins_match_unpartitioned_self_join():
    vectors = generate_clustered_vectors(6, 300, 8, 0.2)
    partitions = np.array_split(np.arange(len(vectors)), 4)
    cells = [
        CoverTree.build(ids, vectors[ids], np.ones_like(ids)) for ids in partitions
    ]
    merged = merge_join_results(
        [join(*pair, 0.98) for pair in combinations_with_replacement(cells, 2)]
    )
    full_tree = build_cover_tree(vectors)
    np.testing.assert_equal(
        merged, merge_join_results([join(full_tree, full_tree, 0.98)])
    )
    np.testing.assert_array_equal(
        merged["links"], (vectors @ vectors.T >= 0.98).sum(axis=1)
    )


def test_join_of_dissimilar_cells_is_empty():
    left = build_cover_tree(np.eye(4)[:2])
    right = build_cover_tree(np.eye(4)[2:])
    assert not any(map(len, merge_join_results([join(left, right, 0.98)]).values()))


def test_multi_cell_groups_with_edge_cases_match_brute_force(spark, as_if_large):
    vectors = [(v, 0) for v in generate_clustered_vectors(4, 250, 5, 0.15).tolist()]
    vectors += [(v, 1) for v in generate_clustered_vectors(5, 150, 2, 0.01).tolist()]
    vectors += [([scale, 2 * scale], 2) for scale in [1.0] * 30 + [3.0, 1e300, 1e-300]]
    vectors += [([1.0, 2.0], label) for label in (3, None, None)] + [
        ([1.0, 2.0, 0.0], 2)
    ]
    vectors += [([1.0, 0, 0, 0], 4), ([49.0, 9, 3, 3], 4), ([49.0, -9, -3, -3.001], 4)]
    vectors += 2 * [
        (v, 2)
        for v in (None, [], [0.0, 0.0], [1.0, None], [math.nan, 1], [math.inf, 1])
    ]
    rows = [(n, *vector) for n, vector in enumerate(vectors)]
    rows += [rows[0], (None, *vectors[1]), (None, None, None)]

    groups, degrees = brute_force_components(rows, are_linked)
    group_ids = [smallest_id(rows, group) for group in groups]
    expected = [
        (row[0], degree, group_id, row[0] == group_id)
        for row, degree, group_id in zip(rows, degrees, group_ids)
    ]
    df = make_df(spark, VECTORS_SCHEMA, rows).selectExpr(
        "*", "1 AS unit", "2 AS row", "3 AS n_links"
    )
    assert_same_rows(
        collect_sorted_rows(embedding_groups(df, cell_size=40, bundle_size=3)), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert embedding_groups(make_df(spark, VECTORS_SCHEMA, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    result = queries.embedding_near_duplicates(spark, sample_dir)
    assert_matches_reference_sql(
        result, "embedding_near_duplicates", "embeddings", sample_dir
    )


def test_float_vectors_are_compared_in_double_precision(spark):
    vectors = [vector.tolist() for vector in generate_clustered_vectors(3, 300, 5, 0.1)]
    invalid = [None, [], [0.0, -0.0], [1.0, None], [math.nan, 1.0], [math.inf, 1.0]]
    extreme = [[3e38, 3e38], [1e-45, 1e-45], [1.0, 1.0], [1.0, 1.0]]
    rows = [(n, vector, 1) for n, vector in enumerate(extreme + invalid + vectors)]
    float_df = make_df(spark, "vec_id long, embedding array<float>, label int", rows)
    double_df = float_df.withColumn(
        "embedding", float_df.embedding.cast("array<double>")
    )
    groups = collect_sorted_rows(embedding_groups(float_df, cell_size=128))
    assert groups == collect_sorted_rows(embedding_groups(double_df))
    assert [row[1:3] for row in groups[:10]] == [(3, 0)] * 4 + [
        (0, n) for n in range(4, 10)
    ]
