"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewrec.llm.common import checkpointed


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component): the smallest node reachable from every node that has a link.

    Links are undirected. Each pass first connects the larger neighbours of every node to
    its smallest neighbour, then the node and its smaller neighbours to the smallest of
    them. Passes end when every node points straight at its component's smallest node,
    after about log(longest path) of them. Minima are pre-aggregated before each shuffle,
    and a node with very many links is split by Spark's skew-join handling. Every pass is
    written to the shared checkpoint folder, so a lost executor repeats one pass at most.
    """
    up = F.greatest(a, b).alias("node"), F.least(a, b).alias("to")
    edges = checkpointed(links.select(*up).where("node <> to").distinct())
    while not _all_stars(edges):
        both = edges.unionByName(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.min("to").alias("least"))
        large = (both.join(least.select("node", F.least("node", "least").alias("least")), "node")
                 .where("to > node").select(F.col("to").alias("node"), F.col("least").alias("to")).distinct())
        least = large.groupBy("node").agg(F.min("to").alias("least"))
        small = large.join(least, "node").where("to <> least").select(F.col("to").alias("node"), F.col("least").alias("to"))
        edges = checkpointed(small.unionByName(least.select("node", F.col("least").alias("to"))).distinct())
    roots = edges.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
    return edges.select("node", F.col("to").alias("component")).unionByName(roots)


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node has one link and no link leads to a node that has one itself."""
    sources = edges.groupBy("node").agg(F.count("*").alias("n"))
    inner = edges.select(F.col("to").alias("node")).distinct().withColumn("n", F.lit(2))
    return sources.unionByName(inner).groupBy("node").agg(F.sum("n").alias("n")).where("n > 2").isEmpty() and \
        sources.where("n > 1").isEmpty()
