"""Token ids of a corpus in binary files for training.

Documents are encoded, end with an end id, and follow one another in ascending
``doc_id``. Their ids are cut into sequences of equal length and stored as Arrow
streams. Each file holds two streams, one after the other:

1. ``ids`` and ``mask``, both fixed-size lists of ``length`` items, in one record
   batch. Sequence k starts at a fixed distance from the batch's beginning, so a
   reader that maps the file gets any sequence without copying or parsing. Ids take
   the smallest unsigned type that the vocabulary fits. The mask is false on the
   padding after a file's last document.
2. ``doc_id`` and ``n_tokens``, to find documents in the sequences.

Files are written and read by Spark, and so may lie in any store that it reaches.
A lost task writes its files anew.
"""

from __future__ import annotations

import os
import string
import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pluvio.llm.tables import read_documents
from pluvio.llm.textblocks import TextBlock, blocks, per_text_sum, ragged
from pluvio.session import checkpoint_root

MEMORY_BYTES = 48 << 20  # of remembered words in each Python worker
MARKS = ".,;:!?"
_IS_MARK = np.isin(np.arange(256), list(MARKS.encode()))
_IS_PLAIN = np.isin(np.arange(256), list((string.ascii_letters + string.digits).encode()))


class WordMemory:
    """The ids of words met before, in flat arrays: about 30 bytes a word.

    ``encode`` takes words as bytes and gives all their ids in a row and how many each
    has. When the arrays outgrow ``limit`` bytes, all but the current words are forgotten.
    With ``lower``, words that differ by A-Z and a-z alone have the same ids; with
    ``marks``, so has a word whether or not a mark follows it.
    """

    def __init__(self, encode: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]], limit: int = MEMORY_BYTES,
                 lower: bool = False, marks: bool = False):
        self.encode, self.limit, self.lower, self.marks = encode, limit, lower, marks
        self.forget()

    def forget(self) -> None:
        self.keys, self.starts, self.lengths = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int32)
        self.ids = np.empty(0, np.int32)

    def n_bytes(self) -> int:
        return sum(x.nbytes for x in (self.keys, self.starts, self.lengths, self.ids))

    def look_up(self, block: TextBlock, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all the given words in a row, and how many each has."""
        hashes, first, which = np.unique(block.hashes(starts, ends, self.lower), return_index=True, return_inverse=True)
        if self.n_bytes() > self.limit:
            self.forget()
        at = np.searchsorted(self.keys, hashes)
        new = np.ones(len(hashes), bool)
        inside = at < len(self.keys)
        new[inside] = self.keys[at[inside]] != hashes[inside]
        if new.any():
            raw = block.data.tobytes()
            ids, lengths = self.encode([raw[a:b] for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())])
            begins = len(self.ids) + np.cumsum(lengths) - lengths
            self.keys, self.starts, self.lengths = (
                np.insert(old, at[new], added) for old, added in ((self.keys, hashes[new]), (self.starts, begins), (self.lengths, lengths))
            )
            self.ids = np.concatenate([self.ids, ids])
            at = np.searchsorted(self.keys, hashes)
        lengths = self.lengths[at[which]].astype(np.int64)
        return self.ids[ragged(self.starts[at[which]], lengths)], lengths


_encoders: dict[str, tuple[WordMemory, int]] = {}


def _encoder(path: str) -> tuple[WordMemory, int]:
    """A worker's encoder for a tokenizer file whose pieces never cross white space, and its vocabulary size."""
    if path not in _encoders:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)

        def encode(batch: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
            found = [e.ids for e in tokenizer.encode_batch_fast([w.decode("utf-8", "replace") for w in batch], add_special_tokens=False)]
            return np.fromiter((i for x in found for i in x), np.int32), np.fromiter(map(len, found), np.int64)

        cut = tokenizer.pre_tokenizer.pre_tokenize_str if tokenizer.pre_tokenizer else lambda text: [text]
        marks = all(len(cut(f"{c}{m}")) == 2 for c in "a1" for m in MARKS)
        lower = tokenizer.normalizer is not None and tokenizer.normalizer.normalize_str(string.ascii_uppercase) == string.ascii_lowercase
        _encoders[path] = WordMemory(encode, lower=lower, marks=marks), tokenizer.get_vocab_size()
    return _encoders[path]


def encode_texts(block: TextBlock, words: WordMemory, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts in a row, each with the end id after it, and how many each has."""
    starts, ends, pointers = block.words()
    if words.marks:
        marked = np.flatnonzero(_IS_MARK[block.data[ends - 1]] & (ends - starts > 1))
        marked = marked[_IS_PLAIN[block.data[ends[marked] - 2]]]
        at = ends[marked] - 1
        starts, ends = np.insert(starts, marked + 1, at), np.insert(ends, marked, at)
        pointers = np.searchsorted(starts, block.offsets)
    ids, lengths = words.look_up(block, starts, ends)
    sizes = per_text_sum(lengths, pointers)
    return np.insert(ids, np.cumsum(sizes), end_id), sizes + 1


def to_file(ids: np.ndarray, doc_ids: list, sizes: np.ndarray, length: int) -> bytes:
    """One file's content."""
    rows = -(-len(ids) // length)
    padded = np.zeros(rows * length, ids.dtype)
    padded[: len(ids)] = ids
    sink = pa.BufferOutputStream()
    sequences = [pa.FixedSizeListArray.from_arrays(pa.array(x), length) for x in (padded, np.arange(rows * length) < len(ids))]
    documents = [pa.array(doc_ids, pa.int64()), pa.array(sizes, pa.int64())]
    for columns, names in ((sequences, ["ids", "mask"]), (documents, ["doc_id", "n_tokens"])):
        batch = pa.RecordBatch.from_arrays(columns, names)
        with pa.ipc.new_stream(sink, batch.schema) as writer:
            writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def read_file(source: pa.Buffer | pa.NativeFile) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """The sequences and the documents of one file, without copying them."""
    source = pa.BufferReader(source) if isinstance(source, pa.Buffer) else source
    found = []
    for _ in range(2):
        with pa.ipc.open_stream(source) as stream:
            found += list(stream)  # reads to the stream's end, where the next one begins
    return found[0], found[1]


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 2, length: int = 2048, file_tokens: int = 4_000_000) -> None:
    """Encode ``docs`` with the tokenizer file and write them to the new ``folder``.

    A file closes with the document that brings it to ``file_tokens``. Null and
    empty texts are the end id alone. Rows with equal or null ``doc_id`` are
    written each on its own, nulls first.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, vocabulary = _encoder(tokenizer)
        kind = np.min_scalar_type(max(vocabulary - 1, end_id))
        ids, doc_ids, sizes, held = [], [], [], 0

        def close() -> pa.RecordBatch:
            content = to_file(np.concatenate(ids), doc_ids, np.concatenate(sizes), length)
            ids.clear(), doc_ids.clear(), sizes.clear()
            return pa.RecordBatch.from_arrays([pa.array([content], pa.binary())], ["value"])

        for batch in blocks(batches):
            more, counts = encode_texts(TextBlock(batch.column("text")), words, end_id)
            ids.append(more.astype(kind))
            doc_ids += batch.column("doc_id").to_pylist()
            sizes.append(counts)
            held += len(more)
            if held >= file_tokens:
                yield close()
                held = 0
        if held:
            yield close()

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = ordered.mapInArrow(pack, "value binary")
    # The text writer puts out a row's bytes as they are; the line end after them follows the streams' own end.
    files.select(F.col("value").cast("string")).write.option("maxRecordsPerFile", 1).text(folder)


def read_token_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document in the files: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids_crc32`` (of its ids as little-endian 32-bit integers)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                sequences, documents = read_file(content.as_buffer())
                ids = sequences.column("ids").flatten().to_numpy()
                ends = np.cumsum(documents.column("n_tokens").to_numpy())
                starts = np.concatenate([[0], ends[:-1]])
                sums = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(starts, ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path] * len(ends)), *documents.columns, pa.array(starts, pa.int64()), pa.array(sums, pa.int64())],
                    ["path", "doc_id", "n_tokens", "within", "ids_crc32"],
                )

    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    documents = files.mapInArrow(read, "path string, doc_id long, n_tokens long, within long, ids_crc32 long")
    totals = documents.groupBy("path").agg(F.sum("n_tokens").alias("tokens"), F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    in_order = Window.orderBy(F.col("first_id").asc_nulls_first(), "last_id", "path").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select("path", F.coalesce(F.sum("tokens").over(in_order), F.lit(0)).alias("before"))  # one row per file
    return documents.join(before, "path").select("doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")


def run_token_files(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the documents as token files below the checkpoint folder, and say where each is in them."""
    folder = f"{checkpoint_root(spark)}/token-files-{uuid.uuid4().hex}"
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(read_documents(spark, tables_dir), folder, tokenizer)
    return read_token_documents(spark, folder)
