"""Remove passages that occurred before: every run of 20 words whose word sequence
starts earlier too, in a document with a smaller id or earlier in the same one.

Two passes over the texts:

1. Each partition sketches its windows, and the sketches are merged into one
   count-min sketch of fixed size. A window is counted by its anchor, the
   smallest hash among its 10-word runs: equal windows have equal anchors, so an
   anchor's count is never below the window's, and neighbouring windows mostly
   share one, which leaves a sixth as much to count. Counters stop at two,
   because only "seen again" matters.
2. Windows whose anchor the sketch takes for repeated are grouped by a 96-bit
   hash, which gives the first document of each. The sketch can only call too
   many windows repeated, never too few, so no repeat is lost.

Grouping combines equal windows before the shuffle, so a passage that a third of
all documents share costs a row per task. A sketch of ``2**log_cells`` cells takes
an eighth as many bytes in each Python worker, whatever the corpus; when a corpus
outgrows it, more windows reach the exact grouping and the result stays the same.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pluvio.llm.tables import free_names, read_documents
from pluvio.llm.textblocks import (
    IS_SPACE,
    TextBlock,
    blocks,
    owner,
    per_text_sum,
    span_mask,
    string_column,
    whole_windows,
    window_hashes,
)

SLICES = 128  # the sketch is merged in so many parts
_FLUSH = 2_000_000


def _anchors(words: np.ndarray, size: int) -> np.ndarray:
    """For each window start, the smallest hash of the runs of half its size within it."""
    runs = window_hashes(words, size // 2)
    n = len(words) - size + 1
    anchors = runs[:n].copy()
    for k in range(1, size - size // 2 + 1):
        np.minimum(anchors, runs[k : k + n], out=anchors)
    return anchors


def _anchor_places(words: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """The hash at every place that is the anchor of some window in ``starts``."""
    if not len(starts):
        return np.empty(0, np.uint64)
    runs, reach = window_hashes(words, size // 2), size - size // 2
    anchors = np.zeros(len(runs) + reach, np.uint64)
    anchors[starts + reach] = _anchors(words, size)[starts]
    highest = anchors[: len(runs)].copy()
    for k in range(1, reach + 1):
        np.maximum(highest, anchors[k : k + len(runs)], out=highest)
    return runs[highest == runs]


def _cells(hashes: np.ndarray, log_cells: int) -> tuple[np.ndarray, np.ndarray]:
    """The two counters of each hash, one in each half of the sketch."""
    half = np.uint64(log_cells - 1)
    shift = np.uint64(64) - half
    return hashes >> shift, ((hashes * np.uint64(0xD6E8FEB86659FD93)) >> shift) + (np.uint64(1) << half)


def repeated_cells(docs: DataFrame, size: int, log_cells: int) -> np.ndarray:
    """The merged sketch as one bit per counter: set where it reached two."""
    per_slice = 2**log_cells // SLICES

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[np.ndarray] = []

        def parts() -> pa.RecordBatch:
            hashes = np.concatenate(pending)
            pending.clear()
            cells = np.sort(np.concatenate(_cells(hashes, log_cells)))
            third = np.zeros(len(cells), bool)
            third[2:] = cells[2:] == cells[:-2]
            cells = cells[~third].astype(np.int64)  # two of a kind say all there is to say
            bounds = np.searchsorted(cells, np.arange(SLICES + 1) * per_slice)
            inside = (cells % per_slice).astype("<u4")
            return pa.RecordBatch.from_arrays(
                [pa.array(np.arange(SLICES, dtype=np.int32)), pa.array([inside[a:b].tobytes() for a, b in zip(bounds, bounds[1:])])],
                ["slice", "cells"],
            )

        for batch in blocks(batches):
            block = TextBlock(batch.column("text"))
            starts, ends, pointers = block.words()
            pending.append(_anchor_places(block.hashes(starts, ends), whole_windows(pointers, size), size))
            if sum(map(len, pending)) > _FLUSH:
                yield parts()
        if pending:
            yield parts()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, np.ndarray] = defaultdict(lambda: np.zeros(per_slice, np.uint8))
        for batch in batches:
            for part, cells in zip(batch.column("slice").to_pylist(), batch.column("cells")):
                found, times = np.unique(np.frombuffer(cells.as_buffer(), "<u4"), return_counts=True)
                counts[part][found] = np.minimum(counts[part][found] + times, 2)
        for part, count in counts.items():
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([np.packbits(count == 2).tobytes()])], ["slice", "bits"])

    merged = docs.select("text").mapInArrow(sketch, "slice int, cells binary").repartition("slice").mapInArrow(merge, "slice int, bits binary")
    bits = np.zeros((SLICES, per_slice // 8), np.uint8)
    for row in merged.toLocalIterator():
        bits[row["slice"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.ravel()


def _is_set(bits: np.ndarray, cells: np.ndarray) -> np.ndarray:
    return (bits[cells >> np.uint64(3)] >> (np.uint8(7) - (cells & np.uint64(7)).astype(np.uint8))) & np.uint8(1) == 1


class _Windows:
    """The windows of a block that the sketch takes for repeated."""

    def __init__(self, block: TextBlock, size: int, bits: np.ndarray, log_cells: int):
        self.starts, self.ends, self.pointers = block.words()
        words = block.hashes(self.starts, self.ends)
        at = whole_windows(self.pointers, size)
        if len(at):
            first, second = _cells(_anchors(words, size)[at], log_cells)
            at = at[_is_set(bits, first)]
            second = second[_is_set(bits, first)]
            at = at[_is_set(bits, second)]
        self.at = at
        self.doc = owner(self.pointers)[at]
        self.key = window_hashes(words, size)[at] if len(at) else np.empty(0, np.uint64)
        self.more = (window_hashes(words, size, seed=1)[at] >> np.uint64(32)).astype(np.int64) if len(at) else np.empty(0, np.int64)


def _first_of_each(key: np.ndarray, more: np.ndarray, ids: np.ndarray) -> list[np.ndarray]:
    order = np.lexsort((ids, more, key))
    key, more, ids = key[order], more[order], ids[order]
    first = np.ones(len(key), bool)
    first[1:] = (key[1:] != key[:-1]) | (more[1:] != more[:-1])
    return [key[first], more[first], ids[first]]


def remove_repeated_passages(docs: DataFrame, size: int = 20, log_cells: int = 28) -> DataFrame:
    """``docs`` with ``text`` reduced to the words that no earlier passage covers,
    joined by single spaces, and two new columns: ``n_words`` (before) and ``n_removed``.

    Windows are judged on the texts as given. Rows with equal ``doc_id`` count as
    the same document, and so don't remove each other's words; rows with a null
    one take no part and lose nothing. Null texts stay null, and have no words.
    Other columns pass unchanged; a new column whose name is taken gets a leading
    underscore.
    """
    spark = docs.sparkSession
    known = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null and text is not null")
    sketch = spark.sparkContext.broadcast(repeated_cells(known, size, log_cells))
    own, total, removed = free_names(docs, "first_here", "n_words", "n_removed")

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[list[np.ndarray]] = []

        def combined() -> pa.RecordBatch:
            arrays = _first_of_each(*(np.concatenate(x) for x in zip(*pending)))
            pending.clear()
            return pa.RecordBatch.from_arrays([pa.array(arrays[0].view(np.int64)), pa.array(arrays[1]), pa.array(arrays[2])], ["key", "more", "doc_id"])

        for batch in blocks(batches):
            w = _Windows(TextBlock(batch.column("text")), size, sketch.value, log_cells)
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            pending.append([w.key, w.more, ids[w.doc]])
            if sum(len(x[0]) for x in pending) > _FLUSH // 2:
                yield combined()
        if pending:
            yield combined()

    firsts = (
        known.mapInArrow(candidates, "key long, more long, doc_id long")
        .groupBy("key", "more")
        .agg(F.min("doc_id").alias("holder"))
        .groupBy("holder")
        .agg(F.collect_list("key").alias(own))
    )
    joined = docs.join(firsts, docs["doc_id"] == firsts["holder"], "left").drop(firsts["holder"])
    names = docs.columns

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            text = batch.column("text")
            block = TextBlock(text)
            w = _Windows(block, size, sketch.value, log_cells)
            keep_all = batch.column("doc_id").is_null().to_numpy(zero_copy_only=False)
            lists = batch.column(own)
            bounds = lists.offsets.to_numpy() - lists.offsets[0].as_py()
            listed = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            salt = _row_salt(len(block))
            here = w.key ^ salt[w.doc]
            mine = np.isin(here, listed ^ np.repeat(salt, np.diff(bounds)))
            first = np.zeros(len(here), bool)
            first[np.unique(here, return_index=True)[1]] = True
            gone = ~(mine & first) & ~keep_all[w.doc]
            lost = span_mask(w.at[gone], w.at[gone] + size, len(w.starts))
            kept = np.flatnonzero(~lost)
            doc = owner(w.pointers)[kept]
            follows = np.zeros(len(kept), bool)
            follows[1:] = doc[1:] == doc[:-1]
            mask = span_mask(w.starts[kept] - follows, w.ends[kept], len(block.data))
            block.data = np.where(IS_SPACE[block.data], np.uint8(32), block.data)
            columns = [string_column(block, mask, text.is_null()) if n == "text" else batch.column(n) for n in names]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(np.diff(w.pointers), pa.int64()), pa.array(per_text_sum(lost, w.pointers), pa.int64())],
                [*names, total, removed],
            )

    schema = T.StructType([*docs.schema.fields, T.StructField(total, T.LongType()), T.StructField(removed, T.LongType())])
    return joined.mapInArrow(rebuild, schema)


def _row_salt(n: int) -> np.ndarray:
    return np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)


def run_passage_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, how many were removed, and the SHA-256 of what is left."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256")
    )
