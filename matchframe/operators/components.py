"""Connected components of a graph held as an edge table, for graphs of any size.

Edges are rewired towards the smallest node that each node can see, alternately from its larger and its
smaller neighbours, until every component is a star around its smallest node.  The number of rounds grows
with the logarithm of the longest path.  A node's neighbours are only aggregated and joined, never gathered
in one place, so a hub with a third of all edges is no obstacle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.operators.indexing import shared


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node with an edge; the component is its smallest node.

    Edges are undirected; repeated edges, loops and edges with a null end are harmless.
    """
    links = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"),
                         (F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).alias("ok"))
    links = shared(links.where("ok").select("u", "v").distinct())
    state = None
    while True:
        # every larger neighbour moves to the smallest node around u
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        moved = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        moved = moved.where("u <> v").distinct()
        # u and its smaller neighbours move to the smallest of them
        least = moved.groupBy("u").agg(F.min("v").alias("m"))
        tied = moved.join(least, "u")
        links = shared(tied.select(F.explode(F.array(F.struct("u", F.col("m").alias("v")),
                                                     F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
                       .select("e.*").where("u <> v").distinct())
        now = tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if now == state:
            break
        state = now
    roots = links.select(F.col("v").alias("node")).distinct().withColumn("component", F.col("node"))
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
