"""Exact near-duplicate detection for embeddings, by dual-tree traversal of a cover tree per label.

Spark builds the top of each tree, a level at a time, until every node fits into a task. Candidate
node pairs are refined at each level: a pair is pruned or accepted in full as soon as the covering
radii allow. The nodes at the bottom are the cells. Each gets its own subtree, and the remaining
cell pairs are traversed a tile at a time. See ``cover_tree`` for the bounds.

Links are reduced locally to counts and connected components, and are never emitted as pairs. The
bounds do not help on unclustered vectors, or within a dense cluster about as wide as the distance
threshold. The computation is then quadratic, though still spread over tasks of bounded size.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.functions.sampling import uniform
from cartlens.llm import cover_tree
from cartlens.llm.cover_tree import DISTANCE_TOLERANCE, CoverTree
from cartlens.llm.parcels import pack, unpack
from cartlens.operators.graphs import find_component_representatives
from cartlens.operators.joins import lookup_join
from cartlens.sources.scratch import materialize, release, replace_materialized

# Maximum children per split, and the expected number of points sampled as candidate centres.
_FAN_OUT, _CANDIDATES = 16, 256

_SMALLEST_DOUBLE = 5e-324

_MATCHES_SCHEMA = "point long, links long, partner long"


def embedding_groups(
    vectors: DataFrame,
    threshold: float = 0.98,
    cell_size: int = 2048,
    bundle_size: int = 16,
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for each ``(vec_id, embedding, label)`` row.

    Two rows are linked if they have the same label and dimension, and a cosine similarity of at
    least ``threshold`` in double precision. ``n_links`` counts the other rows linked directly.
    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if
    that is the row's own id. A cell has at most ``cell_size`` vectors, and a task holds two
    bundles (hash buckets) of about ``bundle_size`` cells. Larger bundles shuffle less data.

    A row has no links if its label is null, or if its vector is null, empty or zero or has a null
    or non-finite element. Duplicate rows count as separate vectors and are linked to each other.
    ``component_id`` is null only if every id in the component is null. Other columns are ignored,
    and empty input gives an empty result.
    """
    if not -1 < threshold < 1 - 1e-9 or min(cell_size, bundle_size) < 1:
        raise ValueError(
            "The threshold must lie between -1 and 1, and both sizes be at least 1"
        )
    prepared = _prepare_vectors(vectors)
    by_vector = prepared.dropna(subset="digest").groupBy(
        "digest", "space", "vector", "length"
    )
    deduplicated = by_vector.agg(F.count("*").alias("weight"))
    points = materialize(
        deduplicated.withColumn("point", F.monotonically_increasing_id())
    )
    digests = materialize(points.select("digest", "point"))
    matches = _traverse(points, threshold, cell_size, bundle_size)
    components = find_component_representatives(
        matches.selectExpr("point AS a", "partner AS b")
    )
    link_counts = matches.groupBy("point").agg((F.sum("links") - 1).alias("n_links"))
    groups = components.toDF("point", "group")
    point_stats = digests.join(link_counts, "point").join(groups, "point", "left")
    ids = materialize(prepared.select("vec_id", "digest"))
    grouped = materialize(
        lookup_join(ids, point_stats, ["digest"], "left").selectExpr(
            "vec_id",
            "zeroifnull(n_links) AS n_links",
            "coalesce(group, point) AS group",
        )
    )
    release(ids, digests, matches, components)
    min_ids = grouped.groupBy("group").agg(F.min("vec_id").alias("smallest"))
    return (
        lookup_join(grouped, min_ids, ["group"], "left")
        .selectExpr("vec_id", "n_links", "coalesce(smallest, vec_id) AS component_id")
        .withColumn("kept", F.expr("vec_id <=> component_id"))
    )


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``(vec_id, space, vector, length, digest)``, with a null digest for unlinkable rows.

    Single-precision vectors are stored and shuffled unchanged, at half the size of unit vectors.
    They are cast to double before any arithmetic.
    """
    df = vectors.selectExpr("vec_id", "label", "embedding AS vector")
    if df.schema["vector"].dataType.simpleString() != "array<float>":
        doubles = df.withColumn("vector", F.col("vector").cast("array<double>"))
        # Scale by a power of two, which avoids rounding and keeps the squares in range.
        scale = 2.0 ** (
            F.rint(F.log2(F.array_max(F.transform("vector", lambda x: F.abs(x))))) - 1
        )
        scales = F.array_repeat(
            F.greatest(scale, F.lit(_SMALLEST_DOUBLE)), F.size("vector")
        )
        df = doubles.withColumn(
            "vector", F.zip_with("vector", scales, lambda x, divisor: x / divisor)
        )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    space = F.struct("label", F.size("vector").alias("dimensions")).alias("space")
    with_norm = df.select(
        "vec_id", space, "vector", F.sqrt(squared_norm).alias("length")
    )
    # Spark orders NaN above every other double, so the upper bound excludes it too.
    is_valid = F.expr(
        "space.label IS NOT NULL AND length > 0 AND length < double('inf')"
    )
    hashes = (
        F.xxhash64(F.lit(salt), "space", "vector").alias(salt)
        for salt in ("high", "low")
    )
    return with_norm.withColumn("digest", F.when(is_valid, F.struct(*hashes)))


def _unit_vector() -> Column:
    return F.transform("vector", lambda x: x / F.col("length")).alias("unit")


def _traverse(
    points: DataFrame, threshold: float, cell_size: int, bundle_size: int
) -> DataFrame:
    """Return ``(point, links, partner)`` rows for all trees, as defined by ``cover_tree.join``.

    A node's id is the id of its centre point. Releases ``points`` as a side effect.
    """
    max_distance = float(cover_tree.cosine_to_distance(threshold))
    root_ids = materialize(points.groupBy("space").agg(F.min("point").alias("point")))
    roots = lookup_join(
        points, root_ids.select("point"), ["point"], "left_semi"
    ).select(
        "space",
        F.col("point").alias("node"),
        F.array(F.struct("point", _unit_vector())).alias("centres"),
    )
    roots = replace_materialized(root_ids, roots)
    members = replace_materialized(
        points, _assign_nearest_centre(lookup_join(points, roots, ["space"]))
    )
    pairs = members.filter("point = node").selectExpr(
        "node AS root", "node AS a", "node AS b"
    )
    node_matches = []
    while True:
        nodes = materialize(_summarise_nodes(members))
        candidates = materialize(
            _child_pairs(pairs, nodes).filter(
                F.col("nearest") <= max_distance + DISTANCE_TOLERANCE
            )
        )
        is_fully_linked = F.col("furthest") < max_distance - DISTANCE_TOLERANCE
        if not (accepted := candidates.filter(is_fully_linked)).isEmpty():
            node_matches.append(materialize(_link_whole_nodes(accepted, members)))
        pairs = candidates.filter(~is_fully_linked).select("root", "a", "b")
        active_nodes = pairs.select(
            F.explode(F.array("a", "b")).alias("node")
        ).distinct()
        sizes = materialize(nodes.select("node", "points").join(active_nodes, "node"))
        active_members = lookup_join(members, sizes, ["node"])
        if sizes.filter(F.col("points") > cell_size).isEmpty():
            break
        members = replace_materialized(
            members, _split_large_nodes(active_members, cell_size)
        )
    trees = replace_materialized(members, _build_cell_trees(active_members))
    tiled_pairs = materialize(_assign_tiles(pairs, bundle_size))
    cell_matches = _join_cells(tiled_pairs, trees, threshold)
    matches = materialize(reduce(DataFrame.unionByName, node_matches, cell_matches))
    release(trees, tiled_pairs, *node_matches)
    return matches


def _distance(
    unit: Column | str, vector: Column | str, norm: Column | float = 1.0
) -> Column:
    diffs = F.zip_with(unit, vector, lambda x, y: x - y / norm)
    return F.sqrt(F.aggregate(diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff))


def _assign_nearest_centre(members: DataFrame) -> DataFrame:
    """Reassign each point from its ``node`` to the nearest of that node's child ``centres``."""

    def score_centre(centre: Column) -> Column:
        # Break ties by hash, so that even coincident points are split across children.
        tiebreaker = F.when(
            centre["point"] != F.col("point"), F.xxhash64("point", centre["point"])
        )
        distance = _distance(centre["unit"], "vector", F.col("length"))
        return F.struct(
            distance.alias("distance"), tiebreaker, centre["point"].alias("node")
        )

    assigned = members.withColumn(
        "best", F.array_min(F.transform("centres", score_centre))
    )
    return assigned.selectExpr(
        "point",
        "weight",
        "vector",
        "length",
        "node AS parent",
        "best.node",
        "best.distance",
    )


def _summarise_nodes(members: DataFrame) -> DataFrame:
    return members.groupBy("parent", "node").agg(
        F.first(F.when(F.expr("point = node"), _unit_vector()), ignorenulls=True).alias(
            "unit"
        ),
        F.max("distance").alias("radius"),
        F.count("*").alias("points"),
        F.sum("weight").alias("weight"),
    )


def _child_pairs(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Expand node pairs into child pairs, with bounds on the distances between their points."""
    for side in "ab":
        children = nodes.select(
            F.col("parent").alias(side), F.struct("*").alias(f"child_{side}")
        )
        pairs = lookup_join(pairs, children, [side])
    with_distance = pairs.filter("a != b OR child_a.node <= child_b.node").withColumn(
        "distance", _distance("child_a.unit", "child_b.unit")
    )
    return with_distance.selectExpr(
        "root",
        "child_a.node AS a",
        "child_b.node AS b",
        "child_a.weight AS weight_a",
        "child_b.weight AS weight_b",
        "distance - child_a.radius - child_b.radius AS nearest",
        "distance + child_a.radius + child_b.radius AS furthest",
    )


def _link_whole_nodes(accepted: DataFrame, members: DataFrame) -> DataFrame:
    """Return the matches for node pairs in which every pair of points is linked."""
    forward = accepted.selectExpr("a AS node", "weight_b AS links")
    reverse = accepted.filter("a != b").selectExpr("b AS node", "weight_a AS links")
    node_links = (
        forward.union(reverse).groupBy("node").agg(F.sum("links").alias("links"))
    )
    member_edges = lookup_join(members.select("point", "node"), node_links, ["node"])
    centre_edges = accepted.selectExpr("a AS point", "0L AS links", "b AS partner")
    return centre_edges.union(member_edges.select("point", "links", "node"))


def _split_large_nodes(members: DataFrame, cell_size: int) -> DataFrame:
    """Split nodes with more than ``cell_size`` points. Any other node is its own only child."""

    def select_centres(sample: pa.Table) -> pa.Table:
        """Select centres by farthest-first traversal, whose prefixes give a cover at any radius."""
        sample = sample.sort_by([("is_centre", "descending"), ("point", "ascending")])
        unit_vectors = _to_matrix(sample["unit"])
        n_centres = min(
            _FAN_OUT, len(unit_vectors), sample["points"][0].as_py() // cell_size + 2
        )
        distances = np.full(len(unit_vectors), np.inf)
        selected = []
        while len(selected) < n_centres:
            selected.append(distances.argmax())
            distances = np.minimum(
                distances,
                np.linalg.norm(unit_vectors - unit_vectors[selected[-1]], axis=1),
            )
            distances[selected] = -1
        return sample.select(["node", "point", "unit"]).take(selected)

    is_large = F.col("points") > cell_size
    large = members.filter(is_large).withColumn("is_centre", F.expr("point = node"))
    is_sampled = uniform(["point", "points"]) * F.col("points") < _CANDIDATES
    candidates = (
        large.filter(F.col("is_centre") | is_sampled)
        .select("*", _unit_vector())
        .groupBy("node")
    )
    centre_points = candidates.applyInArrow(
        select_centres, "node long, point long, unit array<double>"
    )
    centres = centre_points.groupBy("node").agg(
        F.collect_list(F.struct("point", "unit")).alias("centres")
    )
    reassigned = _assign_nearest_centre(
        lookup_join(large, materialize(centres), ["node"])
    )
    small = members.filter(~is_large).withColumn("parent", F.col("node"))
    return reassigned.unionByName(small.select(*reassigned.columns))


def _build_cell_trees(members: DataFrame) -> DataFrame:
    """Return ``(node, tree)``: each cell's tree, serialized with its unnormalized vectors."""

    def build_tree(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by([("distance", "ascending"), ("point", "ascending")])
        points, weights, norms = (
            cell[name].to_numpy() for name in ("point", "weight", "length")
        )
        vectors = _to_matrix(cell["vector"])
        tree = CoverTree.build(np.arange(len(cell)), vectors / norms[:, None], weights)
        raw_fields = {"ids": points, "vectors": vectors, "lengths": norms}
        reordered = {name: values[tree.ids] for name, values in raw_fields.items()}
        return pa.table(
            {"node": cell["node"][:1], "tree": [pack(**vars(tree) | reordered)]}
        )

    return members.groupBy("node").applyInArrow(build_tree, "node long, tree binary")


def _unpack_tree(packed: bytes) -> CoverTree:
    fields = vars(unpack(packed))
    fields["vectors"] = fields["vectors"] / fields.pop("lengths")[:, None]
    return CoverTree(**fields)


def _assign_tiles(pairs: DataFrame, bundle_size: int) -> DataFrame:
    """Return ``(tile, a, b)``. A root's cells are hashed into bundles; a tile is a bundle pair."""
    cells = pairs.select("root", F.explode(F.array("a", "b")).alias("node")).distinct()
    bundle_counts = cells.groupBy("root").agg(
        F.ceil(F.count("*") / bundle_size).alias("bundles")
    )
    bundle_ids = F.sort_array(
        F.array(*(F.pmod(F.xxhash64(side), "bundles") for side in "ab"))
    )
    tile = F.xxhash64("root", bundle_ids).alias("tile")
    return lookup_join(pairs, bundle_counts, ["root"]).select(tile, "a", "b")


def _join_cells(
    tiled_pairs: DataFrame, trees: DataFrame, threshold: float
) -> DataFrame:
    """Return the matches for cell pairs. A cell is shuffled once per tile, not once per pair."""

    def join_tile(pairs: pa.Table, cells: pa.Table) -> pa.Table:
        packed_trees = dict(zip(cells["node"].to_pylist(), cells["tree"]))
        results = []
        for pair in zip(pairs["a"].to_pylist(), pairs["b"].to_pylist()):
            pair_trees = [
                _unpack_tree(packed_trees[node].as_py()) for node in dict.fromkeys(pair)
            ]
            results.append(cover_tree.join(pair_trees[0], pair_trees[-1], threshold))
        return pa.table(cover_tree.merge_join_results(results))

    tile_cells = tiled_pairs.selectExpr(
        "tile AS to", "explode(array(a, b)) AS node"
    ).distinct()
    trees_by_tile = lookup_join(tile_cells, trees, ["node"]).groupBy("to")
    return (
        tiled_pairs.groupBy("tile")
        .cogroup(trees_by_tile)
        .applyInArrow(join_tile, _MATCHES_SCHEMA)
    )


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)
