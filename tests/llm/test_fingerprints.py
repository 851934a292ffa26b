from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from pluvio.llm.fingerprints import BUCKETS, bucket_counts, fingerprint, likeness, quarters
from pluvio.llm.textblocks import TextBlock
from tests.llm.samples import documents


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdefghijklmnoprstuvwz") for _ in range(rng.randrange(2, 9))) for _ in range(n))


def test_counts_every_triplet_of_each_text_by_itself():
    texts = ["", "ab", "abc", None, "abcabc", "naïve ☃", "abcab"]
    counts = bucket_counts(TextBlock(pa.array(texts)))
    assert counts.sum(axis=1).tolist() == [max(0, len((t or "").encode()) - 2) for t in texts]
    one = bucket_counts(TextBlock(pa.array(["abc", "bca", "cab"])))
    assert np.array_equal(counts[4], 2 * one[0] + one[1] + one[2]) and np.array_equal(counts[6], one.sum(axis=0))


def test_quarters_split_distinct_counts_evenly():
    counts = np.random.default_rng(1).permutation(BUCKETS)[None, :]
    codes = quarters(counts)[0]
    assert np.array_equal(codes, counts[0] * 4 // BUCKETS)


def test_likeness_follows_how_much_is_shared(spark):
    rng = random.Random(2)
    own, other = prose(rng, 600), prose(rng, 600)
    texts = {k: own[: len(own) * (10 - k) // 10] + other[: len(own) * k // 10] for k in range(11)}
    docs = documents(spark, texts).withColumn("mark", fingerprint("text"))
    first = docs.where("doc_id = 0").select(F.col("mark").alias("own"))
    found = [r[0] for r in docs.join(F.broadcast(first)).orderBy("doc_id").select(likeness("own", "mark")).collect()]
    assert found[0] == 1 and found[::3] == sorted(found[::3], reverse=True) and found[1] > 0.8 and 0 <= found[10] < 0.4


def test_odd_rows(spark):
    docs = documents(spark, [(1, None), (2, ""), (3, "x"), (3, "x"), (None, "word " * 50_000), (5, "x y z")])
    rows = docs.withColumn("mark", fingerprint("text")).withColumn("same", likeness("mark", "mark")).collect()
    marks = {(r.doc_id, r.text): r.mark for r in rows}
    assert all(len(r.mark) == 4 + BUCKETS // 2 and r.same == 1 for r in rows)
    assert marks[1, None] == marks[2, ""] == "0" * len(marks[2, ""]) and len(marks) == 5 and len(set(marks.values())) == 4
    assert docs.select(likeness(fingerprint("text"), F.lit(None).cast("string")).alias("v")).where("v is null").count() == 6
    assert docs.limit(0).select(fingerprint("text")).count() == 0
