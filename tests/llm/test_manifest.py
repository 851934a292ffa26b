from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pluvio.llm.manifest import build_manifest, fold_proof, missing_nodes, prove

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(nodes: list[str]) -> tuple[str, list[str]]:
    """The top of a tree over ``nodes`` and each node's siblings on the way, one tree at a time."""
    below = [[k] for k in range(len(nodes))]
    siblings = [""] * len(nodes)
    while len(nodes) > 1:
        runs = [range(k, min(k + 3, len(nodes))) for k in range(0, len(nodes), 3)]
        for run in runs:
            for k in run:
                for first in below[k]:
                    siblings[first] += "".join(nodes[j] for j in run if j != k)
        nodes = [digest(*(nodes[k] for k in run)) for run in runs]
        below = [[first for k in run for first in below[k]] for run in runs]
    return nodes[0], siblings


def expected(rows: list[tuple]) -> dict:
    sources = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        sources[row[1]].append(row)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: climb([leaf(r) for r in sources[s]]) for s in names}
    root, above = climb([trees[s][0] for s in names])
    return {
        r: (leaf(r), trees[s][0], root, own + rest)
        for s, rest in zip(names, above)
        for r, own in zip(sources[s], trees[s][1])
    }


def made_up_rows(sizes: dict) -> list[tuple]:
    rows, n = [], 0
    for source, size in sizes.items():
        for _ in range(size):
            n += 1
            text = [f"line {n}\nend\n", "", None, "naïve ☃ text"][n % 4]
            rows.append((n * 37 % 10007, source, None if n % 5 == 0 else "en", None if n % 7 == 0 else n, text))
    return rows


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 2}, {None: 1, "": 1, "b": 3, "B": 4, "é": 10}, {"one": 82, "two": 27, "three": 28}])
def test_equals_one_tree_at_a_time(spark, sizes):
    rows = made_up_rows(sizes)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = {r.doc_id: (r.leaf, r.subroot, r.root, r.proof) for r in prove(build_manifest(docs)).collect()}
    assert found == {r[0]: v for r, v in expected(rows).items()}


def test_one_source_larger_than_a_task_builds_at_once(spark):
    rows = made_up_rows({"large": 7000, **{f"small {k}": 1 for k in range(200)}})
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {r.doc_id: (r.leaf, r.subroot, r.root, r.proof) for r in prove(build_manifest(docs)).collect()}
    assert found == {r[0]: v for r, v in expected(rows).items()}


def test_changed_copies_do_not_lead_to_the_root(spark):
    docs = spark.createDataFrame(made_up_rows({"a": 40, "b": 3}), SCHEMA)
    copied = F.when(F.col("doc_id") % 2 == 0, F.regexp_replace("text", "\n", "")).otherwise(F.col("text"))
    for r in prove(build_manifest(docs, copied)).join(docs.select("doc_id", "text"), "doc_id").collect():
        assert (r.folded_root == r.root) == (r.doc_id % 2 == 1 or "\n" not in (r.text or ""))


def test_proofs_of_a_few_documents_are_the_same(spark):
    docs = spark.createDataFrame(made_up_rows({"a": 50, "b": 9, "c": 1}), SCHEMA)
    manifest = build_manifest(docs)
    asked = docs.where("doc_id % 7 = 0").select("doc_id")
    some = {r.doc_id: r for r in prove(manifest, asked).collect()}
    assert some == {r.doc_id: r for r in prove(manifest).collect() if r.doc_id % 7 == 0} and some


def test_only_missing_nodes_are_fetched():
    assert missing_nodes({(0, k): 9 for k in range(9)}, 1) == []
    assert missing_nodes({(0, 0): 9, (0, 1): 9}, 1) == [(0, 0, 2), (0, 1, 1), (0, 1, 2)]
    assert missing_nodes({(0, 4): 5, (1, 0): 1}, 3) == [(0, 0, 3), (0, 1, 0), (-1, 0, 2)]


def test_repeated_rows_null_ids_other_columns_and_no_rows(spark):
    rows = [(1, "a", "en", 1, "x"), (1, "a", "en", 1, "x"), (None, "a", None, None, None), (2, None, "en", 1, "y")]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("digest", F.lit("mine")).withColumn("tree", F.lit(9))
    found = prove(build_manifest(docs)).collect()
    assert len(found) == 4 and all(r.folded_root == r.root for r in found)
    assert {(r.doc_id, r.leaf) for r in found} == {(r[0], leaf(r)) for r in rows}
    assert prove(build_manifest(docs.limit(0))).count() == 0


def test_folding_needs_no_spark():
    nodes = [digest(str(k)) for k in range(14)]
    root, siblings = climb(nodes)
    assert {fold_proof(nodes[k], siblings[k], k, 14, 0, 1) for k in range(14)} == {root}
