"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.session import keep

FEW_LINKS = 100_000  # two numbers each: some 2 MB, which one task labels at once


def _star(pairs: DataFrame) -> DataFrame:
    """``pairs`` (node, other) plus the smallest id among each node and its others."""
    lowest = pairs.groupBy("node").agg(F.min("other").alias("low")).select(F.col("node").alias("at"), F.least("node", "low").alias("low"))
    return pairs.join(lowest, pairs["node"] == lowest["at"]).drop("at")


def _labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of all links in ``batches`` (node, other) with their components."""
    table = pa.Table.from_batches(batches, pa.schema([("node", pa.int64()), ("other", pa.int64())]))
    ids, at = np.unique(np.concatenate([c.to_numpy() for c in table.columns]), return_inverse=True)
    one, other = np.split(at, 2)
    top = np.arange(len(ids))
    while (apart := top[one] != top[other]).any():
        a, b = top[one[apart]], top[other[apart]]
        np.minimum.at(top, np.maximum(a, b), np.minimum(a, b))
        while (top[top] != top).any():
            top = top[top]
    yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(ids[top])], ["node", "component"])


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (a, b), where the component is
    the smallest node id reachable.

    Each turn hangs every node on the smallest id it can see, first from its larger
    neighbours, then from its smaller ones, until the links form stars. That takes a
    number of turns that grows with the logarithm of the graph's size, also for long
    chains. Links and labels stay distributed; each turn is checkpointed. Up to
    ``FEW_LINKS`` links are labelled in one task instead, as the many small shuffles
    of these turns take far more time and disk than such links.
    """
    edges = keep(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct())
    if edges.count() <= FEW_LINKS:
        return edges.select(F.col("node").cast("long"), F.col("other").cast("long")).coalesce(1).mapInArrow(_labelled, "node long, component long")
    before = None
    while True:
        both = edges.union(edges.select(F.col("other"), F.col("node")))
        larger = _star(both).where("other > node").select(F.col("other").alias("node"), F.col("low").alias("other")).where("node <> other").distinct()
        smaller = _star(larger)
        edges = keep(
            smaller.select(F.explode(F.array("other", "node")).alias("node"), F.col("low").alias("other"))
            .where("node <> other")
            .distinct()
        )
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if now == before:
            break
        before = now
    tops = edges.select(F.col("other").alias("node"), F.col("other").alias("component"))
    return edges.select("node", F.col("other").alias("component")).union(tops).groupBy("node").agg(F.min("component").alias("component"))
