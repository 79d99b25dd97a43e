"""Iterative graph algorithms using joins and aggregations, without collecting adjacency lists."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.operators.joins import SaltedRows, lookup_join
from cartlens.sources.scratch import materialize, release, replace_materialized


class WeightedEdges:
    """Edges ``(source, target, weight)`` for repeated message passing over ``(node, value)`` rows.

    An optional ``bonus`` column is added to each edge's weighted value.
    """

    def __init__(self, links: DataFrame):
        self._links = SaltedRows(links, ["source"])
        self._bonus = F.col("bonus") if "bonus" in links.columns else F.lit(0)

    def send(self, values: DataFrame) -> DataFrame:
        """Return the unaggregated message that each edge sends to its target node."""
        message = F.col("weight") * F.col("value") + self._bonus
        joined = self._links.join(values.withColumnRenamed("node", "source"))
        return joined.select(F.col("target").alias("node"), message.alias("value"))

    def spread(self, values: DataFrame) -> DataFrame:
        """Return the sum of incoming messages for each target node."""
        return sum_by_node(self.send(values))


def sum_by_node(values: DataFrame) -> DataFrame:
    """Sum the values into one ``(node, value)`` row per node."""
    return values.groupBy("node").agg(F.sum("value").alias("value"))


def iterate(
    state: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    iterations: int,
    save_every: int = 1,
) -> DataFrame:
    """Apply ``step`` repeatedly, checkpointing the state to limit plan size and recomputation.

    Only the latest checkpoint is kept, so ``step`` must not reference earlier ones.
    """
    checkpoint = state.limit(0)
    for iteration in range(iterations):
        if iteration and iteration % save_every == 0:
            state = checkpoint = replace_materialized(checkpoint, state)
        state = step(state)
    return state


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``(node, component, size)`` for undirected edges ``(a, b)`` between distinct nodes.

    Each component is identified by its smallest node ID.
    """
    nodes = find_component_representatives(links.distinct())
    components = nodes.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup_join(nodes, components, ["leader"]).drop("leader")


def find_component_representatives(links: DataFrame) -> DataFrame:
    """Return a scratch table ``(node, leader)`` mapping nodes to their component's representative.

    Each round contracts every node into the node with the lowest random hash within two hops. This
    removes a roughly constant fraction of the nodes, so the number of rounds is logarithmic in the
    component size, even for a long chain.
    """
    both_directions = F.inline(
        F.array(F.struct("a", "b"), F.expr("struct(b AS a, a AS b)"))
    )
    links = materialize(links.filter("a != b").select(both_directions))
    mappings = []
    while not links.isEmpty():
        mapping = materialize(_choose_representatives(links, seed=len(mappings)))
        mappings.append(mapping)
        contracted = links
        for endpoint in "ab":
            contracted = lookup_join(
                contracted, mapping.toDF(endpoint, f"new_{endpoint}"), [endpoint]
            )
        contracted = contracted.selectExpr("new_a AS a", "new_b AS b")
        links = replace_materialized(links, contracted.filter("a != b").distinct())
    nodes = mappings.pop() if mappings else links.toDF("node", "leader")
    for mapping in reversed(mappings):
        resolved = lookup_join(
            mapping, nodes.toDF("leader", "final"), ["leader"], "left"
        )
        nodes = replace_materialized(
            nodes, resolved.selectExpr("node", "coalesce(final, leader) AS leader")
        )
        release(mapping)
    return nodes


def _choose_representatives(links: DataFrame, seed: int) -> DataFrame:
    """Return ``(node, leader)``, choosing the node with the lowest seeded hash within two hops."""
    min_hash_node = F.expr(f"min_by(leader, xxhash64({seed}, leader)) AS leader")
    one_hop = links.select("b", F.explode(F.array("a", "b")).alias("leader"))
    two_hop = lookup_join(links, one_hop.groupBy("b").agg(min_hash_node), ["b"])
    return two_hop.groupBy(F.col("a").alias("node")).agg(min_hash_node)
