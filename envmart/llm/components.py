"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from envmart.llm.storage import stored


def connected(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``edges`` (``a``, ``b``, long); the root is the smallest node.

    Each round links all larger neighbours of a node to its smallest one, then all smaller
    ones, until every component is a star. Rounds grow with the logarithm of the size.
    Smallest neighbours are stored, so that a small table of them is broadcast and a skewed join split.
    """
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b"), "edges")
    while True:
        both = edges.union(edges.select("b", "a"))
        near = stored(both.groupBy("a").agg(F.min("b").alias("low"), F.max("b").alias("high")), "near")
        if near.filter("low < a and low < high").isEmpty():  # in stars a node has only larger neighbours, or a single one
            return near.select(F.col("a").alias("node"), F.least("a", "low").alias("root"))
        up = stored(edges.join(near.select(F.col("a").alias("b"), F.least("a", "low").alias("m")), "b").select("a", F.col("m").alias("b")), "up")
        least = stored(up.groupBy("a").agg(F.min("b").alias("m")), "smallest")
        # All edges to a smallest neighbour become one here, so repeated edges need not be sought.
        down = up.join(least, "a").filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(down.union(least), "edges")
