"""Approximate nearest neighbours by multi-index hashing.

Vectors become binary codes: a rotation is learned that loses as little as possible
when each rotated component is cut to its sign. A code is split into bytes and
every byte has its own index. Two codes within a Hamming radius r of each other
must have some byte within r // (number of bytes), so probing the indexes for such
bytes finds every code within the radius. What is found is ranked by its inner
product with the query, in double precision on the original vectors.

Rows and queries are dealt into blocks of bounded size, and each pair of blocks is
searched by itself, so no task holds more than one block of each. The radius is
learned from the sample that the rotation is learned from. A query that finds
fewer than ``k`` rows in a block widens its radius there.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pluvio.llm.textblocks import ragged
from pluvio.sources.tables import read_table

_BITS_APART = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8)[None, :])


@dataclass
class BinaryCodes:
    mean: np.ndarray
    rotation: np.ndarray  # dimensions x bits
    radius: int

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """A row of bytes for each vector."""
        return np.packbits((vectors - self.mean) @ self.rotation > 0, axis=1)


def fit_codes(sample: np.ndarray, k: int, found: float = 0.98, turns: int = 30, seed: int = 3) -> BinaryCodes:
    """Learn the rotation, and the radius that holds the share ``found`` of the ``k``
    nearest neighbours of some of the sample's vectors."""
    size = sample.shape[1]
    rng = np.random.default_rng(seed)
    mean = sample.mean(0) if len(sample) else np.zeros(size)
    rotation = np.linalg.qr(rng.normal(size=(size, size)))[0]
    for _ in range(turns if len(sample) else 0):
        turned = (sample - mean) @ rotation
        u, _, v = np.linalg.svd((sample - mean).T @ np.sign(turned))
        rotation = u @ v
    codes = BinaryCodes(mean, rotation, size)
    if len(sample) > k:
        some = rng.permutation(len(sample))[:300]
        scores = sample[some] @ sample.T
        scores[np.arange(len(some)), some] = -np.inf
        nearest = np.argpartition(-scores, k - 1, 1)[:, :k]
        code = codes.encode(sample)
        apart = np.bitwise_count(code[some][:, None] ^ code[nearest]).sum(2)
        codes.radius = int(np.quantile(apart, found))
    return codes


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, codes: BinaryCodes, k: int):
    """For each query, its ``k`` best rows of one block: query ids, row ids and scores."""
    rows, asked = codes.encode(vectors), codes.encode(queries)
    parts = rows.shape[1]
    order = np.argsort(rows, axis=0, kind="stable")
    bounds = np.stack([np.searchsorted(rows[order[:, p], p], np.arange(257)) for p in range(parts)])
    out: list[tuple] = []
    for query_id, vector, code in zip(query_ids, queries, asked):
        radius = codes.radius
        others = len(ids) - np.count_nonzero(ids == query_id)
        while True:
            near = np.zeros(len(ids), bool)
            for p in range(parts):
                probes = np.flatnonzero(_BITS_APART[code[p]] <= radius // parts)
                near[order[ragged(bounds[p, probes], bounds[p, probes + 1] - bounds[p, probes]), p]] = True
            at = np.flatnonzero(near)
            at = at[(np.bitwise_count(rows[at] ^ code).sum(1) <= radius) & (ids[at] != query_id)]
            if len(at) >= min(k, others):
                break
            radius += parts
        scores = (vectors[at] * vector).sum(1)
        best = np.lexsort((ids[at], -scores))[:k]
        out.append((np.full(len(best), query_id), ids[at[best]], scores[best]))
    return [np.concatenate(x) for x in zip(*out)] if out else [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]


def usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a vector that is not null, all zeros, or holding null or non-finite components."""
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")).where(
        F.col("vec_id").isNotNull() & F.coalesce(fine, F.lit(False)) & F.exists("embedding", lambda x: x != 0)
    )


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, sample_rows: int = 20_000, block_rows: int = 8192) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each row of ``queries``, the ``k`` rows of
    ``vectors`` with the largest inner product among those found, best first, ties to
    the smaller ``vec_id``. A query is not its own neighbour. All rows, if fewer than ``k``.

    Both tables have ``vec_id`` and ``embedding``. Unusable vectors take no part, nor do
    those whose length is not the sample's most common one. The rotation is fitted to at
    most ``sample_rows`` vectors, chosen by a hash of their id; every row is indexed.
    """
    rows, asked = usable(vectors), usable(queries)
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).collect()
    schema = "query_id long, vec_id long, score double"
    if not sample:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    lengths = [len(r.embedding) for r in sample]
    size = max(set(lengths), key=lengths.count)
    codes = fit_codes(np.array([r.embedding for r in sample if len(r.embedding) == size]), k)
    rows, asked = rows.where(F.size("embedding") == size), asked.where(F.size("embedding") == size)
    row_blocks, query_blocks = (-(-max(1, t.count()) // n) for t, n in ((rows, block_rows), (asked, block_rows // 4)))

    def dealt(table: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return table.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_blocks - 1).cast("long")))
        )

    def matrix(table: pa.Table) -> np.ndarray:
        return table.column("embedding").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, size)

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        ids = [t.column("vec_id").to_numpy() for t in (left, right)]
        found = search_block(ids[0], matrix(left), ids[1], matrix(right), codes, k)
        return pa.table([pa.array(found[0], pa.int64()), pa.array(found[1], pa.int64()), pa.array(found[2], pa.float64())], ["query_id", "vec_id", "score"])

    pair = ["row_block", "query_block"]
    found = (
        dealt(rows, "row_block", row_blocks, "query_block", query_blocks).groupBy(*pair)
        .cogroup(dealt(asked, "query_block", query_blocks, "row_block", row_blocks).groupBy(*pair))
        .applyInArrow(search, schema)
    )
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def run_nearest_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every vector whose id is divisible by 20, among all vectors."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
