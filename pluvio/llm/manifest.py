"""A Merkle manifest of a corpus: one digest that stands for every document, and for
each document a short proof that it is part of it.

A document's leaf is the SHA-256 of its fields. The leaves of one source, by
``doc_id``, form a tree: every three neighbours are hashed together, level by level,
until one digest is left, the subroot. The subroots, by source, form a last tree of
the same kind, and its top is the root. A proof lists the siblings on the way from a
leaf to the root; whoever holds the root can check a document with it alone.

Proofs are made for a whole pack of neighbouring leaves at a time. A pack first works
out which nodes its proofs need that its own leaves do not give, the smallest such set.
It fetches these with one join, hashes the nodes in between once for all its leaves,
and then writes out each leaf's proof on the spot. A node near the root is thus fetched
once a pack and not once a document.

Only digests are shuffled, never texts. Packs hold a bounded number of leaves whether
one source has most of the documents or each has a few.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvio.operators.windows import with_row_index
from pluvio.session import keep

FANOUT = 3
LEVELS = 8  # so many levels are built in one task, from up to 3**8 neighbouring nodes
TOP = -1  # the tree of subroots; the trees of the sources are numbered from 0

_NODE = "tree long, level int, at long, size long, start long, digest string"


@dataclass
class Manifest:
    """``leaves`` has a row per document and its place; ``nodes`` every node above and
    the leaves themselves; ``trees`` is the number of sources."""

    leaves: DataFrame
    nodes: DataFrame
    trees: int


def document_digest(text: str | Column = "text") -> Column:
    """The leaf of a document: the SHA-256 of ``doc_id``, ``source``, ``lang``, ``n_chars``
    and ``text``, each as its length in bytes, a colon and the value, or ``-`` if null."""
    fields = [F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), F.col(text) if isinstance(text, str) else text]
    marked = [F.concat(F.octet_length(c.cast("string")).cast("string"), F.lit(":"), c.cast("string")) for c in fields]
    return F.sha2(F.concat(*[F.coalesce(c, F.lit("-")) for c in marked]).cast("binary"), 256)


def node_digest(children: list[str]) -> str:
    return hashlib.sha256("".join(children).encode()).hexdigest()


def _above(size: int) -> int:
    return -(-size // FANOUT)


def build_manifest(docs: DataFrame, copied: str | Column = "text") -> Manifest:
    """The tree over all documents.

    ``copied`` is the text that a copy of the corpus holds for each document, to be
    checked by ``prove``. Rows with equal ``doc_id`` stand in order of their leaves, and
    those with a null one come first. Columns other than the five hashed ones are not read.
    """
    leaves = keep(
        docs.select(
            F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("name"),  # null first, then by bytes
            F.col("doc_id").cast("long").alias("doc_id"),
            document_digest().alias("digest"),
            document_digest(copied).alias("copied"),
        )
    )
    order = ["name", "doc_id", "digest"]
    ranges = keep(leaves.repartitionByRange(*order).withColumn("range", F.spark_partition_id()))
    ranges = with_row_index(ranges, [], order, [["range"]], "place")
    trees = ranges.groupBy("name").agg(F.min("place").alias("start"), F.count("*").alias("size"), F.min("range").alias("range"))
    trees = keep(with_row_index(trees, [], ["start"], [["range"]], "tree")).drop("range")
    leaves = keep(
        ranges.join(trees, "name").select(
            "doc_id", "tree", F.lit(0).alias("level"), (F.col("place") - F.col("start")).alias("at"), "size", "start", "digest", "copied"
        )
    )
    nodes = leaves.select("tree", "level", "at", "size", "start", "digest")
    for above in _grow(nodes):
        nodes = nodes.union(above)
    count = trees.count()
    subroots = nodes.where("size = 1").select(
        F.lit(TOP).cast("long").alias("tree"), F.lit(0).alias("level"), F.col("tree").alias("at"),
        F.lit(count).cast("long").alias("size"), F.lit(0).cast("long").alias("start"), "digest",
    )
    nodes = nodes.union(subroots)
    for above in _grow(subroots):
        nodes = nodes.union(above)
    return Manifest(leaves, nodes.select("tree", "level", "at", "digest"), count)


def _pack() -> Column:
    """Neighbouring subtrees of up to 3**8 nodes whose first nodes lie close together."""
    span = FANOUT**LEVELS
    return F.floor((F.col("start") + F.col("at") - F.col("at") % span) / span)


def _grow(nodes: DataFrame) -> Iterator[DataFrame]:
    """All nodes above the given ones, which make up whole levels, some levels at a time."""

    def climb(table: pa.Table) -> pa.Table:
        rows = sorted(zip(*(table[c].to_pylist() for c in ("tree", "at", "level", "size", "start", "digest"))))
        out = []
        for _ in range(LEVELS):
            parents: dict[tuple, list[str]] = {}
            for tree, at, level, size, start, digest in rows:
                if size > 1:
                    parents.setdefault((tree, at // FANOUT, level + 1, _above(size), start), []).append(digest)
            rows = [(*place, node_digest(children)) for place, children in parents.items()]
            out += rows
        columns = list(zip(*out)) or [[]] * 6
        names = ["tree", "at", "level", "size", "start", "digest"]
        found = pa.table({n: pa.array(c, pa.string() if n == "digest" else pa.int64()) for n, c in zip(names, columns)})
        return found.select(["tree", "level", "at", "size", "start", "digest"]).set_column(1, "level", found["level"].cast(pa.int32()))

    top = 0
    while not (unfinished := nodes.where((F.col("size") > 1) & (F.col("level") == top))).isEmpty():
        nodes = keep(unfinished.groupBy(_pack().alias("pack")).applyInArrow(climb, _NODE))
        yield nodes
        top += LEVELS
        nodes = nodes.withColumn("start", F.floor(F.col("start") / FANOUT**LEVELS))


def _families(nodes: dict[tuple[int, int], int]) -> Iterator[tuple[int, int, int, range]]:
    """The parents ``tree, at`` of nodes ``(tree, at): size of their level``, with the size
    of the parents' level and the places of all their children."""
    for tree, parent, size in dict.fromkeys((tree, at // FANOUT, size) for (tree, at), size in nodes.items() if size > 1):
        yield tree, parent, _above(size), range(parent * FANOUT, min(parent * FANOUT + FANOUT, size))


def _way_up(leaves: dict[tuple[int, int], int], trees: int) -> Iterator[tuple[int, dict[tuple[int, int], int]]]:
    """``(level, nodes)`` from the leaves to the root, through their sources' trees and then the last one."""
    for nodes in (leaves, {(TOP, tree): trees for tree, _ in leaves}):
        level = 0
        while nodes:
            yield level, nodes
            nodes = {(tree, parent): size for tree, parent, size, _ in _families(nodes)}
            level += 1


def missing_nodes(leaves: dict[tuple[int, int], int], trees: int) -> list[tuple[int, int, int]]:
    """The fewest nodes ``(tree, level, at)`` that the proofs of all given leaves need
    beside what the leaves themselves give."""
    return [
        (tree, level, child)
        for level, nodes in _way_up(leaves, trees)
        for tree, _, _, children in _families(nodes)
        for child in children
        if (tree, child) not in nodes
    ]


def expand_proofs(
    leaves: dict[tuple[int, int], int], trees: int, digests: dict[tuple[int, int, int], str]
) -> tuple[dict[tuple[int, int, int], str], str]:
    """The proof of every node on the way from the leaves to the root, and the root. A
    proof is the siblings' digests, level by level, in one string. ``digests`` holds those
    of the leaves and of the missing nodes, and gets those in between."""
    levels = list(_way_up(leaves, trees))
    for level, nodes in levels:
        for (tree, at), size in nodes.items():
            if size == 1 and tree != TOP:
                digests[TOP, 0, tree] = digests[tree, level, at]
        for tree, parent, _, children in _families(nodes):
            digests[tree, level + 1, parent] = node_digest([digests[tree, level, c] for c in children])
    proofs: dict[tuple[int, int, int], str] = {}
    for level, nodes in reversed(levels):
        for (tree, at), size in nodes.items():
            if size == 1:
                proofs[tree, level, at] = "" if tree == TOP else proofs[TOP, 0, tree]
        for tree, parent, _, children in _families(nodes):
            for c in children:
                if (tree, c) in nodes:
                    siblings = "".join([digests[tree, level, s] for s in children if s != c])
                    proofs[tree, level, c] = siblings + proofs[tree, level + 1, parent]
    return proofs, digests[TOP, levels[-1][0], 0]


def fold_proof(digest: str, proof: str, at: int, size: int, tree: int, trees: int) -> str:
    """The root that a document's digest and its proof lead to."""
    used = 0
    for at, size in ((at, size), (tree, trees)):
        while size > 1:
            first = at - at % FANOUT
            others = min(FANOUT, size - first) - 1
            cut, end = used + 64 * (at - first), used + 64 * others
            digest = node_digest([proof[used:cut], digest, proof[cut:end]])
            used, at, size = end, at // FANOUT, _above(size)
    return digest


def prove(manifest: Manifest, asked: DataFrame | None = None) -> DataFrame:
    """One row per document (or per document whose ``doc_id`` is in ``asked``):
    ``doc_id, leaf, subroot, root, proof, folded_root``.

    ``proof`` holds the siblings' digests from the leaf to the root, 64 characters each.
    ``folded_root`` is what they give with the copied text's digest: the root if and only
    if the copy is true. An empty corpus has no rows.
    """
    trees = manifest.trees
    leaves = manifest.leaves
    if asked is not None:
        leaves = leaves.join(asked.select("doc_id").distinct(), "doc_id", "left_semi")
    leaves = leaves.withColumn("pack", _pack())

    def places(table: pa.Table) -> dict[tuple[int, int], int]:
        return dict(zip(zip(table["tree"].to_pylist(), table["at"].to_pylist()), table["size"].to_pylist()))

    def ask(table: pa.Table) -> pa.Table:
        columns = list(zip(*missing_nodes(places(table), trees))) or [[]] * 3
        pack = pa.array([table["pack"][0].as_py()] * len(columns[0]), pa.int64())
        return pa.table([pack, pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int32()), pa.array(columns[2], pa.int64())], ["pack", "tree", "level", "at"])

    def answer(table: pa.Table, fetched: pa.Table) -> pa.Table:
        digests = dict(zip(zip(*(fetched[c].to_pylist() for c in ("tree", "level", "at"))), fetched["digest"].to_pylist()))
        rows = list(zip(*(table[c].to_pylist() for c in ("doc_id", "tree", "at", "size", "digest", "copied"))))
        digests.update({(tree, 0, at): digest for _, tree, at, _, digest, _ in rows})
        proofs, root = expand_proofs(places(table), trees, digests)
        out = []
        for doc_id, tree, at, size, digest, copied in rows:
            proof = proofs[tree, 0, at]
            out.append((doc_id, digest, digests[TOP, 0, tree], root, proof, fold_proof(copied, proof, at, size, tree, trees)))
        names = ["doc_id", "leaf", "subroot", "root", "proof", "folded_root"]
        return pa.table([pa.array(c, pa.int64() if n == "doc_id" else pa.string()) for n, c in zip(names, zip(*out))], names)

    narrow = leaves.select("pack", "tree", "at", "size")
    wanted = narrow.groupBy("pack").applyInArrow(ask, "pack long, tree long, level int, at long")
    fetched = wanted.join(manifest.nodes, ["tree", "level", "at"]).select("pack", "tree", "level", "at", "digest")
    schema = "doc_id long, leaf string, subroot string, root string, proof string, folded_root string"
    return leaves.groupBy("pack").cogroup(fetched.groupBy("pack")).applyInArrow(answer, schema)
