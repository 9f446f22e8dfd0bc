"""Connected components of a node-identifier graph, as iterated joins.

Nodes (guest codes) link to identifiers (an email, a phone); two nodes are in
one component when a chain of shared identifiers joins them. Every node starts
as its own parent. A round finds the smallest grandparent among the nodes that
share an identifier, offers it to the node and to the node's parent, and lets
every node skip to its own grandparent. Chains therefore shorten by half or
more per round, so the rounds grow with the logarithm of the longest chain,
and they end when no parent changes.

The offers are grouped minimums, which combine before the shuffle: an
identifier shared by very many nodes, or a component that holds most of them,
stays cheap. Each round's parents are checkpointed so the plan stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.session import materialize


def connected_components(edges: DataFrame, node: str, ident: str) -> DataFrame:
    """``(node, component)`` for every node of ``edges``; ``component`` is the
    smallest node reachable through shared identifiers."""
    edges = materialize(edges.select(F.col(node).alias("_node"), F.col(ident).alias("_ident")).distinct())
    parents = materialize(edges.select("_node").distinct().select("_node", F.col("_node").alias("_parent")))
    while True:
        above = parents.select(F.col("_node").alias("_parent"), F.col("_parent").alias("_grand"))
        climbed = materialize(parents.join(above, "_parent").select("_node", "_parent", "_grand"))
        # Stored, so that Spark can split the join of an identifier that very many nodes share.
        by_ident = materialize(edges.join(climbed, "_node").groupBy("_ident").agg(F.min("_grand").alias("_least")))
        offers = edges.join(by_ident, "_ident").groupBy("_node").agg(F.min("_least").alias("_least"))
        offered = climbed.join(offers, "_node").select(
            F.explode(
                F.array(
                    F.struct(F.col("_node").alias("_node"), F.least("_least", "_grand").alias("_new")),
                    F.struct(F.col("_parent").alias("_node"), F.col("_least").alias("_new")),
                )
            ).alias("_offer")
        )
        best = offered.select("_offer.*").groupBy("_node").agg(F.min("_new").alias("_new"))
        merged = materialize(
            parents.join(best, "_node").select(
                "_node", F.least("_parent", "_new").alias("_parent"), (F.col("_new") < F.col("_parent")).alias("_moved")
            )
        )
        parents = merged.select("_node", "_parent")
        if merged.filter("_moved").isEmpty():
            return parents.select(F.col("_node").alias(node), F.col("_parent").alias("component"))
