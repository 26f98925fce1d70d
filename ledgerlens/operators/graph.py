"""Connected components of the undirected transfer graph.

Alternating Large-Star and Small-Star rounds (Kiveris et al., "Connected Components in
MapReduce and Beyond", SoCC 2014) contract every component into a star around its smallest
node in O(log^2 n) rounds, whatever the diameter. Each round is a hash aggregate and a
join on the node key, and every round is checkpointed so the lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _symmetric(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    """(u, m): the smallest node of u's closed neighbourhood.

    Dealt out anew, so that the join on u reads a shuffle of its own on either side: only then can
    adaptive execution split the partition of a hub. Most nodes of a large component have the same m,
    so u decides where they go.
    """
    return edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")).repartition("u", "m")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every strictly larger neighbour of u to the smallest node of u's closed neighbourhood."""
    sym = _symmetric(edges)
    return (sym.join(_smallest_neighbour(sym), "u").where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect u and its smaller-or-equal neighbours to the smallest of them."""
    sym = _symmetric(edges).where(F.col("v") <= F.col("u"))
    m = _smallest_neighbour(sym)
    linked = sym.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return (linked.unionByName(m.select("u", F.col("m").alias("v")))
            .where(F.col("u") != F.col("v")).distinct())


def _fingerprint(edges: DataFrame) -> tuple:
    """Row count and hash sum of distinct edges: equal for equal sets, whatever their order."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first())


def connected_components(nodes: DataFrame, edges: DataFrame, checkpoint: bool = True) -> DataFrame:
    """(node, component) where component is the smallest node of the node's component.

    ``nodes`` has one column ``node``; ``edges`` has columns ``u`` and ``v``. Self-loops are ignored.
    """
    current = edges.where(F.col("u") != F.col("v")).select(
        F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct()
    if checkpoint:
        current = current.checkpoint()
    before = _fingerprint(current)
    while True:
        current = _small_star(_large_star(current))
        if checkpoint:
            current = current.checkpoint()
        after = _fingerprint(current)
        if after == before:
            break
        before = after
    # Converged: a forest of stars, each leaf (u) pointing at its root (v), the component minimum.
    parent = current.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component"))
    return (nodes.join(parent, "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))


def wallet_clusters(transfers: DataFrame, checkpoint: bool = True) -> DataFrame:
    """Each address with the smallest address of its cluster and the cluster size."""
    nodes = (transfers.select(F.explode(F.array("from_address", "to_address")).alias("node")).distinct())
    edges = transfers.select(F.col("from_address").alias("u"), F.col("to_address").alias("v"))
    comp = connected_components(nodes, edges, checkpoint)
    if checkpoint:
        comp = comp.checkpoint()
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (comp.join(sizes, "component")
            .select(F.col("node").alias("address"), F.col("component").alias("cluster_id"), "cluster_size"))
