"""Connected components as DataFrame jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.session import cut_lineage


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every node's larger neighbours to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    centre = cut_lineage(both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m")))
    return both.where("b > a").join(centre, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect every node and its smaller neighbours to the smallest of them; ``a`` exceeds ``b``."""
    centre = cut_lineage(edges.groupBy("a").agg(F.min("b").alias("m")))
    others = edges.join(centre, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return others.unionByName(centre.withColumnRenamed("m", "b")).distinct()


def component_of_edges(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Return (node, component) for every node that an edge connects to another one.

    The component is its smallest node. Large-star and small-star steps alternate until nothing
    changes, so chains of any length settle in a number of rounds that grows with the logarithm of
    the number of nodes. Edges and the centres of their nodes are written to the checkpoint folder each
    round; the join of both is then free to split a node with very many edges over many tasks.
    """
    ends = F.greatest(a, b).alias("a"), F.least(a, b).alias("b")
    edges = cut_lineage(edges.where(F.col(a) != F.col(b)).select(*ends).distinct())
    state = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state or not now[0]:
            break
        state = now
        edges = cut_lineage(_small_star(_large_star(edges)))
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())


def connected_components(nodes: DataFrame, links: DataFrame, node: str, key: str) -> DataFrame:
    """Label every node with the smallest node id of its connected component.

    ``links`` joins nodes to shared keys (a node may hold several keys, a key many nodes); nodes
    sharing a key are connected, transitively. Returns (node, component).
    """
    links = links.select(node, key).where(F.col(key).isNotNull() & F.col(node).isNotNull())
    centre = links.groupBy(key).agg(F.min(node).alias("centre"))
    edges = links.join(centre, key).select(node, "centre")
    found = component_of_edges(edges, node, "centre").withColumnRenamed("node", node)
    return nodes.select(node).distinct().join(found, node, "left").select(node, F.coalesce("component", node).alias("component"))
