"""Near-duplicate detection using MinHash LSH buckets and star-shaped candidate graphs.

Documents with identical shingle sets collapse into one node. Within each LSH bucket, members are
compared only with a hub node, so a bucket of n nodes needs n - 1 comparisons. Every candidate edge
is verified against the full shingle sets.

Hub comparisons alone would miss members that are similar to each other but not to the hub, so
buckets that still span multiple connected components go through an exact similarity join. This uses
prefix filtering: similar sets must share one of their rarest shingles (Xiao et al., "Efficient
Similarity Joins", 2008). Those shingles become the new bucket keys, which discounts boilerplate
shared by many documents. Hub comparisons then repeat across components only, with more hubs each
iteration, until no bucket can produce a new edge.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.functions.sampling import uniform
from cartlens.llm.batches import (
    to_list_array,
    map_slices,
    concat_ranges,
    to_struct_array,
    with_struct_fields,
)
from cartlens.llm.identity import content_key, with_documents
from cartlens.llm.minhash import ShingleSets, rows_per_band
from cartlens.llm.words import sanitize_text
from cartlens.operators.graphs import find_component_representatives
from cartlens.operators.joins import lookup_join
from cartlens.sources.scratch import materialize, release, replace_materialized

_SIGNATURE_SCHEMA = "size long, digest struct<high: long, low: long>, bands array<long>"

# Number of hashed shingle frequency counters. Collisions can add comparisons but never drop an edge.
_NUM_COUNTERS = 2**18

# Hubs per bucket in the first iteration of the exact join, and the growth factor per iteration.
_HUB_QUOTA = 32


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching documents by the Jaccard similarity of their ``words``-word shingles.

    LSH bands are sized so that the false negative rate for a pair exactly at ``threshold`` is at
    most ``max_miss_rate``. The rate drops sharply for more similar pairs.
    """

    words: int = 5
    threshold: float = 0.8
    max_miss_rate: float = 1e-4

    def __post_init__(self):
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need at least one word, and a threshold above 0 up to 1"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, which avoids rounding errors at the boundary."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def holds(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether two sets with the given sizes and overlap meet the Jaccard threshold."""
        numerator, denominator = self.ratio
        return denominator * overlap >= numerator * (size + other_size - overlap)


def near_duplicate_groups(
    docs: DataFrame, resemblance: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs``.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if it
    equals the row's own id. Texts are compared in full, regardless of length. Null or blank texts
    have no shingles and never match. Duplicate rows are preserved, and rows that share only an id
    are separate documents. ``component_id`` is null only if every id in the component is null.
    Columns other than ``doc_id`` and ``text`` are ignored. Empty input produces an empty result.
    """
    grouped = _assign_groups(docs.select("doc_id", "text"), resemblance)
    component_ids = grouped.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return lookup_join(grouped, component_ids, ["group"]).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "component_id",
        "doc_id <=> component_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, resemblance: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate to exactly one row per ``near_duplicate_groups`` group, preserving all columns.

    Keeps the row with the smallest id, breaking ties by row digest. All blank texts are kept.
    """
    first_content = F.min(F.struct(F.isnull("doc_id"), "doc_id", "content"))[
        "content"
    ].alias("content")
    representatives = (
        _assign_groups(docs, resemblance).groupBy("group").agg(first_content)
    )
    return with_documents(representatives.select("content"), docs).select("document.*")


def _assign_groups(docs: DataFrame, resemblance: SimilarityConfig) -> DataFrame:
    """Assign each row to a near-duplicate group and return ``(doc_id, content, size, group)``."""
    width = resemblance.words
    band_size = rows_per_band(resemblance.threshold, resemblance.max_miss_rate)

    def compute_signatures(texts: pa.Array) -> pa.Array:
        sets = ShingleSets.of(texts, width)
        keys = sets.band_keys(band_size)
        bands = to_list_array(keys.ravel(), np.full(*keys.shape))
        return to_struct_array(size=sets.sizes, digest=sets.digests(), bands=bands)

    keyed_docs = docs.select("doc_id", content_key(docs), "text")
    signatures = with_struct_fields(
        keyed_docs, map_slices(compute_signatures, _SIGNATURE_SCHEMA, sanitize_text())
    ).drop("text")
    signatures = materialize(
        signatures.withColumn("row", F.monotonically_increasing_id())
    )
    by_digest = signatures.filter("size > 0").groupBy("digest")
    first_row = F.min_by(
        F.struct(F.col("row").alias("node"), "content", "bands"), "row"
    )
    nodes = materialize(
        by_digest.agg(first_row.alias("first")).select("digest", "first.*")
    )

    components = _find_components(docs, nodes, resemblance)
    digest_components = _with_components(nodes.select("digest", "node"), components)
    joined = lookup_join(
        signatures.drop("bands"), digest_components, ["digest"], "left"
    )
    group_id = F.coalesce("component", "row").alias("group")
    grouped = materialize(joined.select("doc_id", "content", "size", group_id))
    release(signatures, nodes, components)
    return grouped


def _find_components(
    docs: DataFrame, nodes: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    """Return the connected components as ``(node, component)``.

    Each component is identified by a representative node, whose own row may be omitted.
    """
    entries = nodes.select("node", F.explode("bands").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("hub"), F.count("*").alias("nodes")
    )
    star_edges = materialize(
        lookup_join(entries, buckets.filter("nodes > 1").drop("nodes"), ["bucket"])
    )

    width = resemblance.words
    candidates = nodes.select("node", "content").join(
        star_edges.select("node").distinct(), "node"
    )
    texts = with_documents(candidates, docs).select("node", "document.text")
    shingles = map_slices(
        lambda batch: ShingleSets.of(batch, width).to_arrow(), "binary", sanitize_text()
    )
    sets = materialize(texts.select("node", shingles.alias("shingles")))

    spokes = star_edges.filter("node != hub")
    initial_edges = spokes.withColumns(
        {"component": F.col("node"), "hub_component": F.col("hub")}
    )
    components = find_component_representatives(
        _confirm(initial_edges, sets, resemblance)
    ).toDF("node", "component")
    by_bucket = _with_components(spokes, components).groupBy("bucket")
    split_buckets = by_bucket.agg(
        F.expr("min(component) < max(component) AS is_split")
    ).filter("is_split")
    unresolved_nodes = (
        lookup_join(spokes, split_buckets, ["bucket"]).select("node").distinct()
    )
    unresolved_sets = materialize(sets.join(unresolved_nodes, "node"))
    release(star_edges, sets)
    if not unresolved_sets.isEmpty():
        components = _resolve_components(unresolved_sets, components, resemblance)
    release(unresolved_sets)
    return components


def _resolve_components(
    sets: DataFrame, components: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    """Merge components until every similar pair in ``sets`` is in the same component."""
    members = candidates = materialize(_prefix_filter_shingles(sets, resemblance))
    hub_quota = _HUB_QUOTA
    while True:
        next_candidates = _select_candidates_and_hubs(
            _with_components(members, components), hub_quota, resemblance
        )
        candidates = replace_materialized(candidates, next_candidates)
        if candidates.isEmpty():
            return components
        hubs = candidates.filter("is_hub").select(
            "bucket", "node", "component", "size", "room"
        )
        hubs = hubs.toDF("bucket", "hub", "hub_component", "hub_size", "hub_room")
        max_overlap = F.least("room", "hub_room")
        spokes = lookup_join(candidates, hubs, ["bucket"]).filter(
            F.expr("component != hub_component")
            & resemblance.holds(max_overlap, F.col("size"), F.col("hub_size"))
        )
        merges = find_component_representatives(_confirm(spokes, sets, resemblance))
        non_root_nodes = components.filter("node != component")
        relabelled = lookup_join(
            non_root_nodes, merges.toDF("component", "leader"), ["component"], "left"
        )
        relabelled = relabelled.select(
            "node", F.coalesce("leader", "component").alias("component")
        )
        components = replace_materialized(components, relabelled.union(merges))
        members = candidates.filter("NOT is_hub").select(*members.columns)
        hub_quota = hub_quota * _HUB_QUOTA


def _with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components, "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def _select_candidates_and_hubs(
    members: DataFrame, hub_quota: int, resemblance: SimilarityConfig
) -> DataFrame:
    """Return the bucket members that could still connect two components, with an ``is_hub`` flag.

    The member with the fewest shingles rarer than the bucket's is chosen as a hub, since it is the
    most likely to match the others. About ``hub_quota`` more hubs are sampled from outside the
    bucket's largest component, because every cross-component pair includes such a member.
    """
    prefix_rank = F.col("size") - F.col("room") + uniform(["node"])
    component_stats = members.groupBy("bucket", "component").agg(
        F.count("*").alias("members"),
        F.min("size").alias("smallest"),
        F.min(prefix_rank).alias("eccentricity"),
        F.min_by("node", prefix_rank).alias("centre"),
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.max_by("component", F.col("members") + uniform(["component"])).alias(
            "largest"
        ),
        (F.sum("members") - F.max("members")).alias("strays"),
        F.min("smallest").alias("smallest"),
        F.min_by("centre", "eccentricity").alias("centre"),
    )
    is_sampled = F.expr("component != largest") & (
        uniform(["node"], hub_quota) * F.col("strays") < hub_quota
    )
    return (
        lookup_join(members, bucket_stats.filter("strays > 0"), ["bucket"])
        .filter(resemblance.holds(F.col("room"), F.col("size"), F.col("smallest")))
        .select(
            *members.columns, (F.expr("node = centre") | is_sampled).alias("is_hub")
        )
    )


def _prefix_filter_shingles(
    sets: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    """Return ``(node, bucket, room, size)`` for each shingle in each set's rarest-first prefix.

    The prefix is long enough that any similar set must share one of its shingles. ``room`` is the
    number of shingles from this one onwards, an upper bound on the overlap of two sets if this is
    the rarest shingle they share.
    """
    frequencies = _count_shingles(sets)
    numerator, denominator = resemblance.ratio

    def extract_prefixes(serialized: pa.Array) -> pa.Array:
        batch = ShingleSets.from_arrow(serialized)
        prefix_lengths = batch.sizes * (denominator - numerator) // denominator + 1
        prefixes = [
            hashes[
                np.argsort(frequencies[hashes % _NUM_COUNTERS], kind="stable")[:length]
            ]
            for hashes, length in zip(batch.each(), prefix_lengths)
        ]
        entries = to_struct_array(
            bucket=np.concatenate(prefixes).view(np.int64),
            room=-concat_ranges(-batch.sizes, prefix_lengths),
            size=np.repeat(batch.sizes, prefix_lengths),
        )
        return to_list_array(entries, prefix_lengths)

    entries = map_slices(
        extract_prefixes,
        "array<struct<bucket: long, room: long, size: long>>",
        "shingles",
    )
    return sets.select("node", F.inline(entries))


def _count_shingles(sets: DataFrame) -> np.ndarray:
    """Approximate shingle frequencies across all sets using a fixed number of hashed counters."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(_NUM_COUNTERS, np.int64)
        for batch in batches:
            slots = ShingleSets.from_arrow(batch["shingles"]).hashes % _NUM_COUNTERS
            counters += np.bincount(slots.view(np.int64), minlength=_NUM_COUNTERS)
        yield pa.record_batch(
            {"slot": np.flatnonzero(counters), "count": counters[counters > 0]}
        )

    partial_counts = sets.select("shingles").mapInArrow(
        count_partition, "slot long, count long"
    )
    slots, counts = (
        c.to_numpy()
        for c in partial_counts.groupBy("slot").sum("count").toArrow().columns
    )
    return np.bincount(slots, counts, _NUM_COUNTERS).astype(np.float32)


def _confirm(
    spokes: DataFrame, sets: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    """Verify ``(hub, node)`` pairs by exact Jaccard similarity and return component edges ``(a, b)``."""

    def count_overlap(left_sets: pa.Array, right_sets: pa.Array) -> pa.Array:
        pairs = zip(
            ShingleSets.from_arrow(left_sets).each(),
            ShingleSets.from_arrow(right_sets).each(),
        )
        return pa.array(
            [len(np.intersect1d(*pair, assume_unique=True)) for pair in pairs]
        )

    canonical_edges = spokes.selectExpr(
        "least(hub, node) AS one",
        "greatest(hub, node) AS other",
        "least(hub_component, component) AS a",
        "greatest(hub_component, component) AS b",
    )
    pairs = materialize(canonical_edges.distinct())
    for side in "other", "one":
        pairs = lookup_join(pairs, sets.toDF(side, f"{side}_set"), [side])
    overlap = map_slices(count_overlap, "long", "one_set", "other_set")
    sizes = (F.expr(f"octet_length({side}_set) DIV 8") for side in ("one", "other"))
    return pairs.filter(resemblance.holds(overlap, *sizes)).select("a", "b")
