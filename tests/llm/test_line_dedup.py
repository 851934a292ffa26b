from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from pluvio.llm.line_dedup import drop_repeated_lines, run_line_dedup
from tests.llm.samples import documents


def expected(texts: dict) -> dict:
    """The same rule line by line."""
    low = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(low)
    holders: dict[str, set] = {}
    for i, t in texts.items():
        for line in (t or "").split("\n"):
            holders.setdefault(key(line), set()).add(i)
    out = {}
    for i, t in texts.items():
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or len(holders[key(x)]) < 2 or min(holders[key(x)]) == i]
        out[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


# Made-up texts for the test.
TEXTS = {
    5: "All rights reserved here\nown line of five\n\nshort\n  ALL RIGHTS reserved here\t",
    2: "all rights reserved here\nall rights reserved here\nshort",
    9: "All Rights Reserved Here",
    11: "\nÉté à la plage\n\nlast of all lines\n",
    12: "été à la plage\nlast of all lines\r",
    13: "Été à la plage\x0b",
    14: None,
    15: "",
    16: "\n\n",
    17: "x" * 50_000 + "\nlast of all lines",
    18: "ninechars\nninechars",
    19: "ninechars",
}


def test_equals_line_by_line_rule(spark):
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.text or "") for r in drop_repeated_lines(documents(spark, TEXTS)).collect()}
    assert got == expected(TEXTS)


def test_repeated_rows_null_ids_and_taken_names(spark):
    docs = documents(spark, [(1, "a long shared line"), (1, "a long shared line"), (None, "a long shared line"), (3, "a long shared line")])
    rows = drop_repeated_lines(docs.withColumn("n_lines", F.lit("mine")).withColumn("lost_keys", F.lit(7))).collect()
    assert sorted((r.doc_id or 0, r.text, r.n_lines, r.lost_keys, r.n_dropped) for r in rows) == [
        (0, "a long shared line", "mine", 7, 0), (1, "a long shared line", "mine", 7, 0),
        (1, "a long shared line", "mine", 7, 0), (3, "", "mine", 7, 1)]


def test_empty_table(spark):
    assert drop_repeated_lines(documents(spark, {1: "a"}).limit(0)).count() == 0


def test_job_over_stored_tables(spark, odd_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    want = {i: (n, d, hashlib.sha256(t.encode()).hexdigest()) for i, (n, d, t) in expected(texts).items()}
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in run_line_dedup(spark, odd_dir).collect()} == want
