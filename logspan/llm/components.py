"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logspan.llm.storage import materialise


def _nearest(pairs: DataFrame) -> DataFrame:
    """Every edge with the smallest neighbour of its ``u``, or ``u`` itself if that is smaller.

    The minimum is aggregated first and joined back.  The neighbours of a node with very
    many of them meet in one partition of that join, which Spark splits if it is large.
    """
    lowest = pairs.groupBy("u").agg(F.min("v").alias("low"))
    return pairs.join(lowest, "u").withColumn("low", F.least("u", "low"))


def _pairs(edges: DataFrame, *pairs: tuple[str, str]) -> DataFrame:
    """For every row, one edge ``u, v`` for each of the named pairs of columns, in one pass."""
    return edges.select(F.inline(F.array(*[F.struct(F.col(u).alias("u"), F.col(v).alias("v")) for u, v in pairs])))


def connected_components(edges: DataFrame, name: str = "components") -> DataFrame:
    """``node, component`` for every node of ``edges (u, v)``; a component is named by its smallest node.

    Each round links the larger neighbours of every node to its smallest one, then
    the smaller ones, which turns each component into a star in a number of rounds
    that grows with the logarithm of its size.  Each round is written to shared
    storage.  Before the first one, each node is linked to its smallest neighbour and
    the node's other neighbours to that one, which leaves few edges where many nodes
    share their neighbours.
    """
    edges = materialise(edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), name)
    near = _nearest(edges)
    others = near.where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
    edges = materialise(near.select("u", F.col("low").alias("v")).union(others).distinct(), name)
    before = None
    while True:
        both = _pairs(edges, ("u", "v"), ("v", "u"))
        large = _nearest(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = materialise(_pairs(_nearest(large), ("v", "low"), ("u", "low")).where("u <> v").distinct(), name)
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.union(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
