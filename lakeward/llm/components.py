"""Connected components of an undirected graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.llm.columns import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges(a, b)``; root is its component's smallest node.

    Each round hangs the larger neighbours of a node on its smallest neighbour
    (large star), then its smaller neighbours likewise (small star).  Distances
    to the root halve about every round, a node's edges are only ever
    summarised by their minimum, and no list of neighbours is built.  Rounds are
    written to shared storage.  Nulls and self-links are ignored; an edge table
    without links gives an empty result.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = stored(links, "links"), None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("root")).withColumn("root", F.least("a", "root"))
        large = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        large = large.union(smallest.where("root < a")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("root"))
        links = stored(
            large.join(lowest, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).where("a <> b")
            .union(lowest).distinct(), "links")
        # Links that all point at a root which has no smaller neighbour are final.
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
