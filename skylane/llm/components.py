"""Connected components of a graph given as pairs of node numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from skylane.llm.tables import saved


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it is connected with, itself included) for
    every node of the links (a, b). Links may repeat, run either way or join a node to itself.

    Alternates two steps until nothing changes: every node hands its larger neighbours to its
    smallest one, then every node hands its smaller neighbours to the smallest of them. The
    rounds grow with the logarithm of the longest path, and no step gathers a node's
    neighbours: they are reduced to their minimum first and joined with it. Every round is
    written down, so a lost executor costs one round at most."""
    edges = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = saved(small.select("e.*").where("a <> b").distinct(), "links")
        now = edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
