"""Connected components of a graph of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.llm.texts import work_table


def hang_on_smallest(pairs: DataFrame, moved: str) -> DataFrame:
    """Hang every node ``u``, and those ``v`` next to it that ``moved`` picks, on the smallest node around ``u``."""
    smallest = pairs.groupBy("u").agg(F.min(F.least("u", "v")).alias("m"))
    neighbours = pairs.where(moved).join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return neighbours.union(smallest.select("u", F.col("m").alias("v"))).where("u > v").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has the columns ``u`` and ``v``; the result has ``u`` (every node
    that is not the smallest of its component) and ``v`` (that smallest node).
    Loops and repeated links do not matter.

    Each step hangs the larger neighbours of every node on its smallest
    neighbour, then the smaller ones; both keep the components, and after a
    number of steps that grows with the logarithm of their size only stars are
    left.  Links stay on the cluster throughout.
    """
    edges = work_table(links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u > v").distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges
        before = state
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = hang_on_smallest(both, "v > u")
        edges = work_table(hang_on_smallest(larger, "true"), "links")
