"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codegauge.llm.storage import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a bigint, b bigint); a component is its smallest node.

    Alternating star contraction: each node's larger neighbours are linked to
    its smallest neighbour, then its smaller ones are, until every component is
    a star.  The edges never grow in number, and rounds grow with the logarithm
    of a component's size, not with the length of its chains.  Loops and
    repeated edges are harmless; edges with a null end are ignored.
    """
    edges = checkpointed(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        state = now
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = edges.select(F.col("b").alias("a"), F.col("a").alias("other")).join(least, "a").select(
            F.col("other").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b")
        edges = checkpointed(small.union(least).distinct())
