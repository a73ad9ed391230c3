"""Connected components of an undirected graph given as an edge list."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vetlake.operators.groups import skew_aware_join
from vetlake.sources.scratch import materialise, staged

# With a fixed node ordering, a dense component of any size contracts in two or three passes. Long paths need reseeding.
_PASSES_PER_ORDER = 3


def assign_connected_groups(df: DataFrame, key: str, edges: DataFrame) -> DataFrame:
    """Add ``group_id``, the minimum ``key`` in each row's connected component, and ``group_size``.

    ``edges`` holds node IDs in columns ``a`` and ``b``. A row with no edges forms a singleton group.
    """
    components = connected_components(edges)
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    node_groups = skew_aware_join(components, groups, ["component"], "inner").select(
        F.col("node").alias(key), "group_id", "group_size"
    )
    return df.join(node_groups, key, "left").withColumns(
        {
            "group_id": F.coalesce("group_id", key),
            "group_size": F.coalesce("group_size", F.lit(1)),
        }
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node with a neighbour, where ``component`` is a representative node ID.

    Uses randomised contraction (Bögeholz et al., 2020). Each pass merges every node into the node with the minimum
    hash among itself and its neighbours, until no edges remain. A pass removes a roughly constant fraction of the nodes
    regardless of graph topology, so even a long path needs only a logarithmic number of passes.
    """
    with ExitStack() as stack:
        edges = stack.enter_context(staged(_deduplicate_edges(edges)))
        leaders_by_pass = []
        while not leaders_by_pass or not edges.isEmpty():
            leaders = stack.enter_context(
                staged(
                    _elect_leaders(
                        edges, seed=len(leaders_by_pass) // _PASSES_PER_ORDER
                    )
                )
            )
            leaders_by_pass.append(leaders)
            for endpoint in ("a", "b"):
                edges = skew_aware_join(
                    edges,
                    leaders.withColumnRenamed("node", endpoint),
                    [endpoint],
                    "inner",
                )
                edges = edges.withColumn(endpoint, F.col("leader")).drop("leader")
            edges = stack.enter_context(staged(_deduplicate_edges(edges)))

        components = leaders_by_pass.pop().withColumnRenamed("leader", "component")
        for leaders in reversed(leaders_by_pass):
            joined = skew_aware_join(
                leaders, components.withColumnRenamed("node", "leader"), ["leader"]
            )
            components = joined.select(
                "node", F.coalesce("component", "leader").alias("component")
            )
        return materialise(components)


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    hashed_endpoints = [
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("hash"), F.col(endpoint).alias("id")
        )
        for endpoint in ("a", "b")
    ]
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(*hashed_endpoints).alias("offer"),
    )
    return candidates.groupBy("node").agg(F.min("offer")["id"].alias("leader"))
