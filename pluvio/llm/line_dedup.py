"""Drop lines that other documents hold too, such as menus, notices and licences.

Every document is cut into lines. A line's key is the line without white space
at its ends and with A-Z in lower case. Keys found in too many documents lose
their lines everywhere but in the document with the smallest id, and the other
lines are put together again in their order.

Only 64-bit hashes of keys and document ids are grouped; the texts move once,
to meet the list of lines that they lose. A line that a third of all documents
hold is counted in partial sums, and the join that spreads its verdict is one
that adaptive execution splits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pluvio.llm.tables import free_names, read_documents
from pluvio.llm.textblocks import TextBlock, blocks, mix, owner, span_mask, string_column


def _line_keys(block: TextBlock, min_chars: int):
    """Lines, their pointers, the hash of each line's key, and which keys are long enough to count."""
    starts, ends, pointers = block.lines()
    word_starts, word_ends, _ = block.words()
    first, after = np.searchsorted(word_starts, starts), np.searchsorted(word_starts, ends)
    filled = first < after
    key_starts, key_ends = starts.copy(), starts.copy()
    key_starts[filled], key_ends[filled] = word_starts[first[filled]], word_ends[after[filled] - 1]
    counts = block.code_points(key_starts, key_ends) >= min_chars
    return starts, ends, pointers, block.hashes(key_starts, key_ends, lower=True), counts


def line_keys(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """One row per document id and distinct line key of at least ``min_chars`` code points."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            _, _, pointers, keys, counts = _line_keys(TextBlock(batch.column("text")), min_chars)
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)[owner(pointers)]
            pairs = np.unique(np.stack([keys[counts].view(np.int64), ids[counts]]), axis=1) if counts.any() else np.empty((2, 0), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["line_key", "doc_id"])

    known = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null and text is not null")
    return known.mapInArrow(read, "line_key long, doc_id long").distinct()


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10, max_documents: int = 1) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, and two new columns:
    ``n_lines`` (before dropping) and ``n_dropped``.

    A key held by more than ``max_documents`` distinct ``doc_id`` keeps its lines
    only in the smallest of them, all of them if that document repeats it.
    Rows with equal ``doc_id`` are treated as one document. Rows with a null
    ``doc_id`` are left whole. A null text is one empty line and stays null. All
    other columns pass unchanged; a new column whose name is taken gets a
    leading underscore.
    """
    lost, total, dropped = free_names(docs, "lost_keys", "n_lines", "n_dropped")
    keys = line_keys(docs, min_chars)
    shared = (
        keys.groupBy("line_key")
        .agg(F.min("doc_id").alias("holder"), F.count("*").alias("documents"))
        .where(F.col("documents") > max_documents)
    )
    losses = (
        keys.join(shared, "line_key")
        .where("doc_id > holder")
        .groupBy(F.col("doc_id").alias("losing_doc"))
        .agg(F.collect_list("line_key").alias(lost))
    )
    joined = docs.join(losses, docs["doc_id"] == losses["losing_doc"], "left").drop(losses["losing_doc"])
    names = docs.columns

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            text = batch.column("text")
            block = TextBlock(text)
            starts, ends, pointers, keys, counts = _line_keys(block, min_chars)
            doc = owner(pointers)
            gone = batch.column(lost)
            rows = np.repeat(np.arange(len(block)), np.diff(gone.offsets.to_numpy()))
            listed = gone.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            drop = counts & np.isin(keys ^ mix(doc.astype(np.uint64)), listed ^ mix(rows.astype(np.uint64)))
            kept = np.flatnonzero(~drop)
            follows = np.zeros(len(kept), bool)  # a kept line brings the line break before it, unless it comes first
            follows[1:] = doc[kept][1:] == doc[kept][:-1]
            mask = span_mask(starts[kept] - follows, ends[kept], len(block.data))
            lines = np.diff(pointers)
            columns = [string_column(block, mask, text.is_null()) if n == "text" else batch.column(n) for n in names]
            losses = np.bincount(doc[drop], minlength=len(block))
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(lines, pa.int64()), pa.array(losses, pa.int64())], [*names, total, dropped]
            )

    schema = T.StructType([*docs.schema.fields, T.StructField(total, T.LongType()), T.StructField(dropped, T.LongType())])
    return joined.mapInArrow(rebuild, schema)


def run_line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its lines, how many it lost, and the SHA-256 of what is left."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256")
    )
