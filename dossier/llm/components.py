"""Connected components of a large graph, as a few rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dossier.plans.lineage import cut_lineage
from dossier.plans.skew import join_grouped


def _point_at_smallest(edges: DataFrame) -> DataFrame:
    """Replace every node's edges by edges to the smallest node it sees."""
    both = edges.union(edges.select("b", "a"))
    smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("smallest"))
    larger = join_grouped(both.where("b > a"), smallest, "a").select(F.col("b").alias("a"), F.col("smallest").alias("b"))
    down = larger.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    lowest = down.groupBy("a").agg(F.min("b").alias("smallest"))
    rest = join_grouped(down, lowest, "a")
    return rest.select("b", "smallest").where("b != smallest").toDF("a", "b").union(lowest.toDF("a", "b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Nodes (`node`) of undirected links (`a`, `b`) with the smallest node they reach (`component`).

    Edges are rewired towards ever smaller nodes until each component is a star around its smallest
    node, which takes about as many rounds as the logarithm of the longest path. A node with very
    many links is aggregated before the shuffle. Links of a node to itself are ignored, so nodes
    without other links are not returned.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    mark = None
    while True:
        edges = cut_lineage(edges)
        # A star's edges all end at nodes that start none; then another round changes nothing.
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == mark or state[0] == 0:
            break
        mark = state
        edges = _point_at_smallest(edges)
    return edges.toDF("node", "component").union(edges.select("b", "b").distinct())
