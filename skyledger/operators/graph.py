"""Connected components of an edge list by alternating large and small stars.

Every node first ties its larger neighbours to the smallest node it knows
(large star), then its smaller neighbours and itself to the smallest of them
(small star). Distances shrink by a factor each round, so long chains settle
in about as many rounds as their length has binary digits, and the edges end
as one star around the smallest node of each component. Minima are combined
on the map side; each round's edges go to the shared checkpoint folder to cut
the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.session import staged


def _tie(edges: DataFrame) -> DataFrame:
    """(a, b, least): every edge with the smallest node that ``a`` sees, itself included."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    return edges.join(least, "a").select("a", "b", F.least("a", "least").alias("least"))


def _round(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    large = _tie(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    small = _tie(large)
    return (small.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
            .where("a != b").distinct())


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst",
                         nodes: DataFrame | None = None) -> DataFrame:
    """(node, component): the smallest node reachable from each node.

    ``nodes`` (column ``node``) adds isolated nodes. Edges are undirected.
    """
    e = edges.select(F.greatest(src, dst).alias("a"), F.least(src, dst).alias("b")).where(
        F.col(src).isNotNull() & F.col(dst).isNotNull())
    e = staged(e.distinct())
    ends = e.select(F.explode(F.array("a", "b")).alias("node"))
    all_nodes = (ends if nodes is None else ends.unionByName(nodes.select("node").where("node is not null"))).distinct()
    stars, before = e.where("a != b"), None
    while True:
        digest = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if digest == before or not digest[0]:
            break
        stars, before = staged(_round(stars)), digest
    return all_nodes.join(stars, all_nodes["node"] == stars["a"], "left").select(
        "node", F.coalesce("b", "node").alias("component"))


def with_sizes(components: DataFrame) -> DataFrame:
    """Add ``component_size``, the number of nodes of each component."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return components.join(sizes, "component")
