"""Connected components of a large undirected graph with DataFrame joins.

Randomised contraction (Bögeholz, Brand and Todor, "In-database connected
component analysis", ICDE 2020): in each round every node joins the neighbour,
or itself, that comes first in an order drawn afresh for the round. The groups
become the nodes of a smaller graph, and the rounds end when no edge is left,
after O(log n) of them on average, however long the chains are. At least one
node per component disappears in each round, so the loop always ends.

A node with very many neighbours never sits in one task: its first neighbour
is found by partial aggregation, and the joins back match many edges with one
row per node, which adaptive execution splits. Each round is written to the
shared folder, so lineage stays short, and removed once it is no longer read.

All joins are sort-merge joins by request. Judged by their compressed files,
tables of nodes look small enough to broadcast long after they have become too
large for the driver's memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canvass.sources.storage import stage, unstage


def _order(node: str, round_no: int) -> Column:
    """Place of a node in the round's own random order."""
    return F.struct(F.xxhash64(F.lit(round_no), F.col(node)).alias("place"), F.col(node).alias("node"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, cluster)`` where cluster is the smallest node (by ``<``) of the node's component.

    ``nodes`` has one column ``node``; ``edges`` has ``u`` and ``v``. Nodes
    without edges form components of their own; edges with a NULL end and
    edges from a node to itself count for nothing.
    """
    links = edges.select("u", "v").where(F.col("u") != F.col("v"))
    links = stage(links.union(links.select("v", "u")).distinct(), "components")
    groups: list[DataFrame] = []
    while not links.isEmpty():
        first = links.groupBy("u").agg(F.min(_order("v", len(groups))).alias("first"))
        joined = stage(first.select("u", F.least("first", _order("u", len(groups))).getField("node").alias("g")), "components")
        ends = links.join(joined.hint("merge"), "u").select("v", F.col("g").alias("gu"))
        ends = ends.join(joined.select(F.col("u").alias("v"), "g").hint("merge"), "v")
        smaller = stage(ends.where(F.col("gu") != F.col("g")).select(F.col("gu").alias("u"), F.col("g").alias("v")).distinct(), "components")
        unstage(links)
        links = smaller
        groups.append(joined)
    unstage(links)
    everyone = nodes.select("node").where(F.col("node").isNotNull()).distinct()
    if not groups:
        return everyone.select("node", F.col("node").alias("cluster"))
    # A group's own group of the next round, and so on, gives each node the last group it reached.
    reached = groups[-1]
    for earlier in reversed(groups[:-1]):
        later = reached.select(F.col("u").alias("g"), F.col("g").alias("last"))
        reached = earlier.join(later.hint("merge"), "g", "left").select("u", F.coalesce("last", "g").alias("g"))
    reached = stage(reached, "components")
    for joined in groups:
        unstage(joined)
    # Written first, so that the join has a shuffle of its own, in which a very large component is split.
    smallest = stage(reached.groupBy("g").agg(F.min("u").alias("cluster")), "components")
    labelled = stage(reached.join(smallest.hint("merge"), "g").select(F.col("u").alias("node"), "cluster"), "components")
    unstage(reached)
    unstage(smallest)
    return everyone.join(labelled.hint("merge"), "node", "left").select("node", F.coalesce("cluster", "node").alias("cluster"))
