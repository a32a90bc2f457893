"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelscope.session import stage


def _lowest(edges: DataFrame) -> DataFrame:
    """(u, low): the smallest node among ``u`` and its neighbours ``v``, by a partial aggregate."""
    return edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))


def connected(edges: DataFrame, name: str = "components") -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b); the root is the component's smallest node.

    Each round hangs the larger neighbours of every node on the smallest node
    around it, then the smaller ones. That node comes from a partial aggregate and
    returns by a join, so no task gathers all neighbours of one node. The number of edges never grows, and rounds needed grow with the
    logarithm of the component size. Every round is written to the shared folder,
    so a lost executor costs one round at most.
    """
    state = None
    now = stage(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b"), name)
    while True:
        both = now.select(F.col("a").alias("u"), F.col("b").alias("v")).union(now.select("b", "a"))
        down = both.where("v > u").join(_lowest(both), "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        down = down.distinct()
        lowest = _lowest(down)
        moved = down.join(lowest, "u").select(F.col("v").alias("a"), F.col("low").alias("b"))
        now = stage(moved.union(lowest).where("a <> b").distinct(), name)
        found = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            break
        state = found
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        now.select("b", "b").distinct()
    )
