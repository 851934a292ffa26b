"""Near-duplicate documents by MinHash with tensored banding.

Two documents are linked when the sets of their word shingles have a Jaccard
similarity of at least ``percent``/100. Candidates come from hash tables whose
keys are pairs: eight short keys on the left and eight on the right, of two
minhashes each, combine to 64 table keys of four minhashes. That takes 32
minhashes for a document instead of 256. A pair at a similarity of exactly 0.8
meets in some table with probability 0.9994.

Documents with equal sets are one class from the start, whatever their number.
All pairs under a table key are never formed. Each key has a leader, the document
that meets most others, so the middle of a group of near copies, and only it is
compared with the rest; what is linked becomes one part. Documents that still share
a key with another part meet again under their rarest shingles. Alike texts must share
one of those, and a copy too far from the middle of its group has so many shingles of
its own that it never gets to the common ones. Comparisons use the full sets, made anew
from whole texts. No link is lost between documents that met.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pluvio.llm.components import connected_components
from pluvio.llm.tables import read_documents
from pluvio.llm.textblocks import TextBlock, blocks, list_column, owner, per_text_sum, whole_windows, window_hashes
from pluvio.session import keep

SIDE_KEYS = 8  # short keys on each side; SIDE_KEYS**2 table keys
SIDE_MINHASHES = 2  # minhashes in a short key
FEW = 4  # a group of so many members is compared in full at first; eight times as many each turn
SIGNATURE = 8  # 64-bit numbers in a set's signature

_rng = np.random.default_rng(77)
_FLIP = _rng.integers(0, 2**63, 2 * SIDE_KEYS * SIDE_MINHASHES, dtype=np.uint64)
_TIMES = _rng.integers(0, 2**63, 2 * SIDE_KEYS * SIDE_MINHASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(block: TextBlock, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, and where each text's begin.

    Shingles are runs of ``size`` words with A-Z in lower case. A text with fewer
    words has its whole sequence as its one shingle; one without words has none.
    """
    starts, ends, pointers = block.words()
    words = block.hashes(starts, ends, lower=True)
    doc = owner(pointers)
    at = whole_windows(pointers, size)
    hashes, docs = [window_hashes(words, size)[at] if len(at) else words[:0]], [doc[at]]
    for n in range(1, size):
        short = np.flatnonzero(np.diff(pointers) == n)
        if len(short):
            hashes.append(window_hashes(words, n, seed=n)[pointers[short]])
            docs.append(short)
    hash_, doc_ = np.concatenate(hashes), np.concatenate(docs)
    order = np.lexsort((hash_, doc_))
    hash_, doc_ = hash_[order], doc_[order]
    new = np.ones(len(hash_), bool)
    new[1:] = (hash_[1:] != hash_[:-1]) | (doc_[1:] != doc_[:-1])
    return hash_[new], np.searchsorted(doc_[new], np.arange(len(block) + 1))


def _sketches(docs: DataFrame, size: int) -> DataFrame:
    """Per document with words: its set's size, a 128-bit hash of the set, its short keys, and a
    signature: for each of 512 bits, whether an odd number of shingles falls on it. Two sets
    differ in at least as many shingles as their signatures in bits."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            sets, pointers = shingle_sets(TextBlock(batch.column("text")), size)
            filled = np.diff(pointers) > 0
            begin = pointers[:-1][filled]
            columns = [batch.column("doc_id").filter(pa.array(filled)), pa.array(np.diff(pointers)[filled])]
            if len(begin):
                total = lambda v: np.add.reduceat(v, begin).view(np.int64)
                lowest = [np.minimum.reduceat((sets ^ f) * t, begin) for f, t in zip(_FLIP, _TIMES)]
                short = [_joint_hash(lowest[k : k + SIDE_MINHASHES]) for k in range(0, len(lowest), SIDE_MINHASHES)]
                keys = np.stack(short, 1).view(np.int64)
                columns += [pa.array(total(sets)), pa.array(total((sets ^ _FLIP[0]) * (sets | np.uint64(1))))]
                at, bit = sets >> np.uint64(6), np.uint64(1) << (sets & np.uint64(63))
                odd = [np.bitwise_xor.reduceat(np.where(at % np.uint64(SIGNATURE) == k, bit, np.uint64(0)), begin) for k in range(SIGNATURE)]
                signs = np.stack(odd, 1).view(np.int64)
            else:
                keys, signs = np.empty((0, 2 * SIDE_KEYS), np.int64), np.empty((0, SIGNATURE), np.int64)
                columns += [pa.array([], pa.int64())] * 2
            rows = np.arange(len(keys) + 1) * SIDE_KEYS
            columns += [list_column(np.ascontiguousarray(k).ravel(), rows, pa.int64()) for k in (keys[:, :SIDE_KEYS], keys[:, SIDE_KEYS:])]
            columns.append(list_column(signs.ravel(), np.arange(len(signs) + 1) * SIGNATURE, pa.int64()))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_a", "set_b", "left_keys", "right_keys", "signature"])

    kind = "doc_id long, n_shingles long, set_a long, set_b long, left_keys array<long>, right_keys array<long>, signature array<long>"
    return docs.mapInArrow(read, kind)


def _joint_hash(minhashes: list[np.ndarray]) -> np.ndarray:
    """One hash for each document's group of minhashes."""
    total = np.zeros(len(minhashes[0]), np.uint64)
    for m in minhashes:
        total = (total ^ m) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return total


def _linked(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b and more) whose full sets are alike enough."""
    names = pairs.columns

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text_a", "text_b"):
            (a, at_a), (b, at_b) = (shingle_sets(TextBlock(batch.column(c)), size) for c in ("text_a", "text_b"))
            salt = np.arange(1, batch.num_rows + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            common = per_text_sum(np.isin(b ^ salt[owner(at_b)], a ^ salt[owner(at_a)]), at_b)
            alike = (100 + percent) * common >= percent * (np.diff(at_a) + np.diff(at_b))
            yield batch.select(names).filter(pa.array(alike))

    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    both = pairs.join(right, "b").join(left, "a").select(*names, "text_a", "text_b")
    return both.mapInArrow(compare, pairs.schema)


def _shingle_groups(members: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Groups of ``members`` (doc_id, weight) that share one of their rarest shingles.

    With a text's shingles in order from the rarest on, the place of the first that it
    shares with another bounds how much the two have in common, and so the ``reach``:
    the largest set that can still be alike. A group belongs to a shingle and a narrow
    range of sizes. Sets of these sizes are its ``own`` members; larger ones visit it.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            sets, pointers = shingle_sets(TextBlock(batch.column("text")), size)
            columns = [*(batch.column(c) for c in ("doc_id", "text_key", "weight")), pa.array(np.diff(pointers))]
            yield pa.RecordBatch.from_arrays([*columns, list_column(sets.view(np.int64), pointers, pa.int64())], names)

    names = ["doc_id", "text_key", "weight", "n", "shingles"]
    rows = texts.join(members, "doc_id").select("doc_id", F.xxhash64("text").alias("text_key"), "weight", "text").distinct()
    sets = keep(rows.mapInArrow(read, "doc_id long, text_key long, weight long, n long, shingles array<long>"))
    each = sets.select("doc_id", "text_key", "weight", "n", F.explode("shingles").alias("shingle"))
    shared = each.groupBy("shingle").agg(F.count("*").alias("holders")).where("holders > 1")
    of_text = Window.partitionBy("doc_id", "text_key")
    alone = F.col("n") - F.count("*").over(of_text)  # shingles that no other member has come first
    place = alone + F.row_number().over(of_text.orderBy("holders", "shingle"))
    step = lambda n: F.floor(F.log2(n) * 32)  # sizes within about 2 %
    least = F.ceil(F.col("n") * percent / 100)
    return (
        each.join(shared, "shingle")
        .withColumn("reach", F.floor((F.col("n") - place + 1) * (100 + percent) / percent) - F.col("n"))
        .where(F.col("reach") >= least)
        .withColumn("step", F.explode(F.sequence(step(least), step(F.least("n", "reach")))))
        .select(
            F.xxhash64("shingle", "step").alias("group"), "doc_id", "n", "weight", "reach",
            ((F.col("step") == step(F.col("n"))) & (F.col("reach") >= F.col("n"))).alias("own"),
        )
    )


def _mixed(groups: DataFrame, parts: DataFrame) -> DataFrame:
    """The rows of ``groups`` that hold several parts, with their ``leader`` and number of ``holders``."""
    now = groups.join(parts, "doc_id")
    own = lambda value: F.when(F.col("own"), value)
    about = now.groupBy("group").agg(
        F.count("*").alias("holders"), F.min("part").alias("low"), F.max("part").alias("high"),
        F.min(own(F.col("n"))).alias("smallest"), F.max(own(F.struct("weight", "doc_id", "n", "reach", "part"))).alias("leader"),
    )
    return now.join(about.where("low < high and leader is not null"), "group").where("reach >= smallest").drop("low", "high", "smallest")


def _pairs(mixed: DataFrame, signatures: DataFrame, few: int, percent: int) -> DataFrame:
    """Pairs (a, b) to compare, with their parts: those with the leader, and in groups of up
    to ``few`` all others whose signatures allow that they are alike."""
    leader = [F.col(f"leader.{c}").alias(f"{c}_a") for c in ("part", "n", "reach")]
    fit = "part_a <> part_b and n_a <= reach_b and n_b <= reach_a"
    led = mixed.where(F.col("holders") > few).select(
        F.col("leader.doc_id").alias("a"), F.col("doc_id").alias("b"), *leader, *(F.col(c).alias(f"{c}_b") for c in ("part", "n", "reach"))
    )
    small = mixed.where(F.col("holders") <= few).join(signatures, "doc_id").select(
        "group", "doc_id", "part", "n", "reach", "own", (F.col("part") == F.col("leader.part")).alias("main"),
        *(F.col("signature")[k].alias(f"s{k}") for k in range(SIGNATURE)),
    )
    one, other = (small.toDF("group", *(f"{c}_{side}" for c in small.columns[1:])) for side in "ab")
    differ = " + ".join(f"bit_count(s{k}_a ^ s{k}_b)" for k in range(SIGNATURE))
    alike = f"{100 + percent} * ({differ}) <= {100 - percent} * (n_a + n_b)"
    both = one.where("not main_a").join(other, "group").where(f"(main_b or doc_id_a < doc_id_b) and (own_a or own_b) and {fit} and {alike}")
    columns = ["a", "b", "part_a", "part_b"]
    return led.where(fit).select(columns).union(both.select("doc_id_a", "doc_id_b", "part_a", "part_b")).groupBy(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).agg(F.min(F.least("part_a", "part_b")).alias("part_a"), F.max(F.greatest("part_a", "part_b")).alias("part_b"))


def _parts(met: DataFrame, signatures: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """``(doc_id, part)`` for all documents that ``met`` under a table key: the smallest id
    that is reachable over links."""
    weights = keep(met.groupBy("doc_id").agg(F.sum("holders").alias("weight")))
    parts = weights.select("doc_id", F.col("doc_id").alias("part"))
    reach = F.floor(F.col("n") * 100 / percent)
    groups = met.join(weights, "doc_id").select(F.col("key").alias("group"), "doc_id", "n", "weight", reach.alias("reach"), F.lit(True).alias("own"))
    few, by_table = FEW, True
    while True:
        mixed = keep(_mixed(groups, parts))
        if mixed.isEmpty():
            return parts
        links = keep(_linked(_pairs(mixed, signatures, few, percent), texts, size, percent).select(F.col("part_a").alias("a"), F.col("part_b").alias("b")).distinct())
        if not links.isEmpty():
            joined = connected_components(links)
            parts = parts.join(joined, parts["part"] == joined["node"], "left")
            parts = keep(parts.select("doc_id", F.coalesce("component", "part").alias("part")))
        groups = mixed.where((F.col("holders") > few) & (F.col("doc_id") != F.col("leader.doc_id"))).select(groups.columns)
        if by_table:
            apart = _mixed(groups, parts).select("doc_id", "weight").distinct()
            groups, by_table = keep(_shingle_groups(apart, texts, size, percent)), False
        few *= 8


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs`` with a ``doc_id``: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id reachable over links, its own included) and
    ``kept`` (whether that is its own).

    Null and empty texts have no shingles and are linked with nothing. Rows with
    equal ``doc_id`` are one document. Rows with a null ``doc_id`` have no result.
    Only ``doc_id`` and ``text`` are read.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    sketches = keep(_sketches(docs.where("text is not null"), size))
    of_set = ["n_shingles", "set_a", "set_b"]
    classes = sketches.groupBy(*of_set).agg(F.min("doc_id").alias("first_id"))
    members = keep(sketches.select("doc_id", *of_set).join(classes, of_set).select("doc_id", "n_shingles", "first_id"))

    firsts = sketches.join(classes.select(F.col("first_id").alias("doc_id")).distinct(), "doc_id", "left_semi")
    keys = firsts.select("doc_id", "n_shingles", F.posexplode("left_keys").alias("i", "l"), "right_keys").select(
        "doc_id", "n_shingles", "i", "l", F.posexplode("right_keys").alias("j", "r")
    ).select(F.xxhash64("i", "l", "j", "r").alias("key"), "doc_id", F.col("n_shingles").alias("n"))
    tables = keys.groupBy("key").agg(F.count("*").alias("holders")).where("holders > 1")
    met = keep(keys.join(tables, "key"))
    texts = keep(docs.join(met.select("doc_id").distinct(), "doc_id", "left_semi"))

    parts = _parts(met, sketches.select("doc_id", "signature"), texts, size, percent).toDF("node", "component")
    found = members.join(parts, members["first_id"] == parts["node"], "left").groupBy("doc_id").agg(
        F.max("n_shingles").alias("n_shingles"), F.min(F.coalesce("component", "first_id")).alias("component_id")
    )
    return docs.select("doc_id").distinct().join(found, "doc_id", "left").select(
        "doc_id",
        F.coalesce("n_shingles", F.lit(0)).alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
        (F.coalesce("component_id", "doc_id") == F.col("doc_id")).alias("kept"),
    )


def keep_one_of_each(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near copies of a document with a smaller id.

    Rows with a null ``doc_id`` stay. All columns pass unchanged.
    """
    copies = near_duplicates(docs, size, percent).where("not kept").select(F.col("doc_id").alias("copy_id"))
    return docs.join(copies, docs["doc_id"] == copies["copy_id"], "left_anti")


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups over four-word shingles at a similarity of 0.8."""
    return near_duplicates(read_documents(spark, tables_dir), size=4, percent=80)
