"""Connected components of a graph given as an edge table.

Alternating large-star and small-star steps hang every node under the smallest
node it can see, until each component is one star around its smallest node.
A step is one aggregation (combined before the shuffle) and one join whose hot
keys Spark can split, so a node with very many neighbours needs no task of its
own.  Every round is written to the shared folder.  There is no round limit:
the loop ends when a round changes nothing, after a number of rounds that grows
with the logarithm of the graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.session import written


def connected_components(edges: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """``(node, component)`` for every node that has an edge to another node.

    ``component`` is the smallest node reachable.  Edges with a NULL end and
    loops are ignored; repeats and directions make no difference.
    """
    a, b = F.col(left), F.col(right)
    stars = written(edges.where(a != b)
                    .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
                    .distinct(), "components")
    before = _fingerprint(stars)
    while True:
        stars = written(_small_star(_large_star(stars)), "components")
        now = _fingerprint(stars)
        if now == before:
            centres = stars.select("component").distinct()
            return stars.union(centres.select("component", "component"))
        before = now


def _fingerprint(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component")),
                           F.sum(F.xxhash64("node", "component") % 1_000_003)).first())


def _large_star(stars: DataFrame) -> DataFrame:
    """Link every node to the smallest neighbour of each of its smaller neighbours."""
    both = stars.select(F.col("component").alias("centre"), F.col("component").alias("seen")).union(
        stars.select(F.col("node"), F.col("component"))).union(
        stars.select(F.col("component"), F.col("node")))
    smallest = both.groupBy("centre").agg(F.min("seen").alias("smallest"))
    return (stars.join(smallest, stars["component"] == smallest["centre"])
            .select("node", F.col("smallest").alias("component")).distinct())


def _small_star(stars: DataFrame) -> DataFrame:
    """Link every node and all its smaller neighbours to the smallest of them."""
    smallest = stars.groupBy(F.col("node").alias("centre")).agg(F.min("component").alias("smallest"))
    lower = (stars.join(smallest, stars["node"] == smallest["centre"])
             .where(F.col("component") != F.col("smallest"))
             .select(F.col("component").alias("node"), F.col("smallest").alias("component")))
    return lower.union(smallest).distinct()
