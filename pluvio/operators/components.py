"""Connected components of a graph that no single machine has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.session import keep


def _with_lowest(pairs: DataFrame) -> DataFrame:
    """``pairs`` (node, other) with ``low``, the smallest id among a node and its others."""
    lowest = pairs.groupBy("node").agg(F.min("other").alias("least_other"))
    return pairs.join(lowest, "node").select("node", "other", F.least("node", "least_other").alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (a, b): the component is the
    smallest node id that can be reached.

    Each turn hangs every node's larger neighbours on the smallest id it sees, then does
    the same from each node to its smaller neighbours, until only stars are left. The
    number of turns grows with the logarithm of the graph's size, for long chains too.
    Each turn is checkpointed, so lost executors cost one turn at most. Links from a node
    to itself make it a component of its own unless it has others.
    """
    links = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct()
    edges = keep(links)
    alone = edges.where("node = other").select("node", F.col("node").alias("component"))
    edges = edges.where("node <> other")
    before = (0, None)  # what a graph without links gives
    while True:
        both = edges.union(edges.select("other", "node"))
        hung = _with_lowest(both).where("other > node").select(F.col("other").alias("node"), F.col("low").alias("other")).distinct()
        stars = _with_lowest(hung).select(F.explode(F.array("node", "other")).alias("node"), F.col("low").alias("other"))
        edges = keep(stars.where("node <> other").distinct())
        state = tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first())
        if state == before:
            break
        before = state
    tops = edges.select(F.col("other").alias("node"), F.col("other").alias("component"))
    found = edges.select("node", F.col("other").alias("component")).union(tops).union(alone)
    return found.groupBy("node").agg(F.min("component").alias("component"))
