"""Cover trees over the unit vectors of one cell, and dual-tree traversal for similarity joins.

A node's points lie within its radius of its centre, which is one of them. Its children cover them
with half that radius, and the first child keeps the centre (Beygelzimer et al., 2006). A node pair
is pruned if its centres are further apart than both radii plus the distance threshold. If even its
furthest points are within the threshold, all its point pairs are linked. Only the rest are expanded.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from cartlens.llm.batches import lengths_to_offsets, concat_ranges

# Rounding margin for distance bounds. Node pairs within it are expanded down to individual points.
DISTANCE_TOLERANCE = 1e-6

_NODE_BATCH_SIZE = 256


def cosine_to_distance(cosine: np.ndarray | float) -> np.ndarray | float:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


@dataclass(frozen=True)
class CoverTree:
    """Array-backed cover tree. Each node is a slice of ``size`` points starting at ``centre``.

    A point has an id, a unit vector and a weight: the number of rows it represents. Node 0 is
    the root, a node's children are contiguous, and a single-point leaf is its own child.
    """

    ids: np.ndarray
    vectors: np.ndarray
    weights: np.ndarray
    centre: np.ndarray
    size: np.ndarray
    radius: np.ndarray
    first_child: np.ndarray
    children: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, vectors: np.ndarray, weights: np.ndarray
    ) -> "CoverTree":
        """Build a tree breadth-first. Requires at least one point."""
        order = np.arange(len(ids))
        nodes = [(0, len(ids))]
        node_attrs = []
        for node, (start, size) in enumerate(nodes):
            if size == 1:
                node_attrs.append((0.0, node, 1))
                continue
            members = order[start : start + size]
            radius = cosine_to_distance((vectors[members] @ vectors[members[0]]).min())
            centres = (
                _assign_centres(vectors[members], radius / 2)
                if radius > DISTANCE_TOLERANCE
                else np.arange(size)
            )
            members[:] = members[np.argsort(centres, kind="stable")]
            sizes = np.unique(centres, return_counts=True)[1]
            node_attrs.append((radius, len(nodes), len(sizes)))
            nodes.extend(zip(start + lengths_to_offsets(sizes), sizes))
        columns = map(np.array, (*zip(*nodes), *zip(*node_attrs)))
        return cls(ids[order], vectors[order], weights[order], *columns)

    def children_of(self, nodes: np.ndarray) -> np.ndarray:
        """Return the concatenated child indices of the given nodes."""
        return concat_ranges(self.first_child[nodes], self.children[nodes])

    def points_of(self, nodes: np.ndarray) -> np.ndarray:
        """Return the concatenated indices of the points under the given nodes."""
        return concat_ranges(self.centre[nodes], self.size[nodes])

    def node_weights(self) -> np.ndarray:
        """Return the total point weight under each node."""
        prefix_sums = lengths_to_offsets(self.weights)
        return prefix_sums[self.centre + self.size] - prefix_sums[self.centre]


def linked_nodes(
    left: CoverTree, right: CoverTree, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of left nodes, right nodes and a mask of the fully linked node pairs.

    Each point pair with a cosine of at least ``threshold`` is covered by exactly one true entry.
    """
    max_distance = cosine_to_distance(threshold)
    stack = [(np.array([0]), np.array([0]))]
    while stack:
        left_nodes, right_nodes = stack.pop()
        if len(left_nodes) > _NODE_BATCH_SIZE:
            stack.append((left_nodes[_NODE_BATCH_SIZE:], right_nodes))
            left_nodes = left_nodes[:_NODE_BATCH_SIZE]
        cosines = (
            left.vectors[left.centre[left_nodes]]
            @ right.vectors[right.centre[right_nodes]].T
        )
        # Most right nodes are too far from every left node, so prune on their maximum cosine first.
        search_radius = (
            max_distance
            + DISTANCE_TOLERANCE
            + left.radius[left_nodes].max()
            + right.radius[right_nodes]
        )
        in_range = cosine_to_distance(cosines.max(axis=0)) <= search_radius
        right_nodes = right_nodes[in_range]
        cosines = cosines[:, in_range]
        distances = cosine_to_distance(cosines)
        radii = left.radius[left_nodes, None] + right.radius[right_nodes]
        both_leaves = (left.size[left_nodes, None] == 1) & (
            right.size[right_nodes] == 1
        )
        all_linked = np.where(
            both_leaves,
            cosines >= threshold,
            distances + radii < max_distance - DISTANCE_TOLERANCE,
        )
        if all_linked.any():
            yield left_nodes, right_nodes, all_linked
        undecided = (
            ~both_leaves
            & ~all_linked
            & (distances - radii <= max_distance + DISTANCE_TOLERANCE)
        )
        for row in np.flatnonzero(undecided.any(axis=1)):
            candidates = right_nodes[undecided[row]]
            stack.append(
                (left.children_of(left_nodes[[row]]), right.children_of(candidates))
            )


def join(left: CoverTree, right: CoverTree, threshold: float) -> dict[str, np.ndarray]:
    """Return each linked ``point`` with its weighted count of ``links`` and a ``partner``.

    The point-partner edges form the same connected components as the links, with one entry per
    point. In a self-join (``right is left``), a point's links include its own weight.
    """
    trees = [left] if right is left else [left, right]
    ids = np.concatenate([tree.ids for tree in trees])
    offsets = 0, len(ids) - len(right.ids)
    weights = left.node_weights(), right.node_weights()
    node_links = [np.zeros_like(tree_weights) for tree_weights in weights]
    edges = []
    for left_nodes, right_nodes, linked in linked_nodes(left, right, threshold):
        node_links[0][left_nodes] += linked @ weights[1][right_nodes]
        node_links[1][right_nodes] += (linked * weights[0][left_nodes, None]).sum(
            axis=0
        )
        rows, columns = _spanning_entries(linked)
        edges.append(
            np.stack(
                [
                    left.centre[left_nodes[rows]],
                    right.centre[right_nodes[columns]] + offsets[1],
                ]
            )
        )
    links = np.zeros(len(ids), np.int64)
    for tree, offset, link_counts in zip(trees, offsets, node_links):
        nodes = np.flatnonzero(link_counts)
        points = tree.points_of(nodes) + offset
        sizes = tree.size[nodes]
        np.add.at(links, points, link_counts[nodes].repeat(sizes))
        edges.append(np.stack([points, (tree.centre[nodes] + offset).repeat(sizes)]))
    partners = ids[_label_components(len(ids), np.concatenate(edges, 1))]
    return {
        "point": ids[links > 0],
        "links": links[links > 0],
        "partner": partners[links > 0],
    }


def merge_join_results(results: list[dict[str, np.ndarray]]) -> dict[str, np.ndarray]:
    """Merge several ``join`` results into one with a single entry per point."""
    points, links, partners = (
        np.concatenate([result[name] for result in results])
        for name in ("point", "links", "partner")
    )
    ids, edges = np.unique(np.stack([points, partners]), return_inverse=True)
    totals = np.zeros(len(ids), np.int64)
    np.add.at(totals, edges[0], links)
    return {
        "point": ids,
        "links": totals,
        "partner": ids[_label_components(len(ids), edges)],
    }


def _assign_centres(vectors: np.ndarray, radius: float) -> np.ndarray:
    """Map each vector to the index of a centre within ``radius``. Centres are further apart."""
    assignments = np.full(len(vectors), -1)
    for index, vector in enumerate(vectors):
        if assignments[index] < 0:
            remaining = assignments[index:]
            remaining[
                (remaining < 0) & (vectors[index:] @ vector >= 1 - radius**2 / 2)
            ] = index
    return assignments


def _spanning_entries(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a sparse subset of the true entries that preserves row-column connectivity."""
    n_rows, n_columns = linked.shape
    first_links = np.zeros_like(linked)
    first_links[np.arange(n_rows), linked.argmax(axis=1)] = True
    first_links[linked.argmax(axis=0), np.arange(n_columns)] = True
    rows, columns = np.nonzero(linked & first_links)
    components = _label_components(
        n_rows + n_columns, np.stack([rows, n_rows + columns])
    )
    return np.nonzero(
        linked & (first_links | (components[:n_rows, None] != components[n_rows:]))
    )


def _label_components(count: int, edges: np.ndarray) -> np.ndarray:
    """Label each of ``count`` vertices with the lowest index in its connected component."""
    labels = np.arange(count)
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(labels, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(labels, labels[labels]):
            labels = labels[labels]
        edges = labels[edges]
    return labels
