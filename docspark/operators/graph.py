"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docspark.session import stored


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())


def components(edges: DataFrame) -> DataFrame:
    """Components of an undirected graph given as edges in the first two columns.

    Returns ``node, component`` for every node of an edge, where ``component`` is the smallest node
    of the component. Each round first links every node's larger neighbours to its smallest
    neighbour, then every node and its smaller neighbours to the smallest of them, until the
    edges are stars around the smallest nodes. The number of rounds grows with the logarithm of
    the longest path. Minima combine before their shuffle and each join has one row per node on
    one side, so adaptive execution can split a node with very many edges. Rounds are stored in
    the shared folder and nothing is cached. Edges with a null end are ignored.
    """
    a, b = (F.col(c) for c in edges.columns[:2])
    edges = stored(edges.where(a.isNotNull() & b.isNotNull())
                   .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "edges")
    nodes = edges.where("u = v").select("u").distinct()  # may have no other edge
    edges = edges.where("u > v")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (both.where("v > u").join(least, "u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u")
                 .select(F.explode(F.array(F.struct("u", F.col("m").alias("v")),
                                           F.struct(F.col("v").alias("u"), F.col("m").alias("v"))))
                         .alias("e")).select("e.u", "e.v").where("u > v").distinct())
        edges = stored(small, "edges")
        after = _fingerprint(edges)
        if after == before:
            break
        before = after
    found = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    centres = edges.select(F.col("v").alias("u")).unionByName(nodes).distinct()
    return found.unionByName(centres.join(edges.select("u"), "u", "left_anti")
                             .select(F.col("u").alias("node"), F.col("u").alias("component")))


def connected_components(edges: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """Components of nodes that share keys, given as ``(node, key)`` rows.

    Returns ``node, component`` as in ``components``; ``nodes`` adds isolated nodes. The nodes of a
    key are linked to its smallest node, never to each other.
    """
    edges = edges.select("node", "key")
    hubs = edges.groupBy("key").agg(F.min("node").alias("hub"))
    found = components(edges.join(hubs, "key").select("node", "hub"))
    if nodes is None:
        return found
    return (nodes.select("node").distinct().join(found, "node", "full_outer")
            .select("node", F.coalesce("component", "node").alias("component")))
