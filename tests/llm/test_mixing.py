from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from pluvio.llm.mixing import mixing_rates, repeat_by_rate, run_mixing
from tests.llm.samples import documents

WORDS = {"a": "red green blue grey pink".split(), "b": "one two three four five".split()}


def corpus(spark):
    rng = random.Random(6)
    text = lambda share: " ".join(rng.choice(WORDS["a" if rng.random() < share else "b"]) for _ in range(80))
    texts = {i: text(1.0 if i < 150 else 0.0 if i < 190 else 0.5) for i in range(200)}
    labels = spark.createDataFrame([(i, "a" if i < 150 else "b") for i in range(190)], "doc_id long, domain string")
    return documents(spark, texts), labels


def words_of(rows, domain: str) -> float:
    return sum(r.rate * r.n_words * r.domain_shares[domain] for r in rows)


def test_expected_words_meet_targets(spark):
    docs, labels = corpus(spark)
    rows = mixing_rates(docs, labels, {"a": 1, "b": 1}).collect()
    assert words_of(rows, "a") == pytest.approx(8000, rel=0.01) and words_of(rows, "b") == pytest.approx(8000, rel=0.01)
    assert min(r.rate for r in rows) >= 0
    full = mixing_rates(docs, labels, {"a": 1, "b": 1}, least_rate=1.0).collect()
    assert min(r.rate for r in full) >= 1
    assert words_of(full, "a") == pytest.approx(words_of(full, "b"), rel=0.01)


def test_rare_domain_of_a_large_table_is_mixed_in(spark):
    ids = spark.range(12_000).select(F.col("id").alias("doc_id"))
    rare = [r.doc_id for r in ids.orderBy(F.xxhash64("doc_id").desc()).limit(3).collect()]
    domain = F.when(F.col("doc_id").isin(rare), "b").otherwise("a")
    docs = ids.withColumn("text", F.when(domain == "b", " ".join(WORDS["b"] * 4)).otherwise(" ".join(WORDS["a"] * 4)))
    rows = mixing_rates(docs, ids.withColumn("domain", domain), {"a": 3, "b": 1}).collect()
    assert min(r.domain_shares.get("b", 0) for r in rows if r.doc_id in rare) > 0.9
    assert words_of(rows, "b") == pytest.approx(60_000, rel=0.01)


def test_repeats_follow_rates(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), (F.col("id") % 3 * 0.75).alias("rate"))
    counts = {r.rate: r["count"] for r in repeat_by_rate(docs).groupBy("rate").count().collect()}
    assert set(counts) == {0.75, 1.5} and counts[0.75] == pytest.approx(1000, rel=0.05) and counts[1.5] == pytest.approx(2000, rel=0.05)


def test_odd_rows_and_taken_names(spark):
    docs = documents(spark, [(1, None), (2, ""), (3, "red red"), (3, "red red"), (None, "one two"), (4, "one one two")]).withColumn("rate", F.lit("mine"))
    labels = spark.createDataFrame([(3, "a"), (4, "b"), (None, "b"), (9, None)], "doc_id long, domain string")
    rows = mixing_rates(docs, labels).collect()
    assert len(rows) == 6 and all(r.rate == "mine" and r._rate >= 0 for r in rows)
    assert [r._rate for r in rows if r.doc_id in (1, 2)] == [1.0, 1.0]
    assert mixing_rates(docs.limit(0), labels).count() == 0
    assert {r._rate for r in mixing_rates(docs, labels.limit(0)).collect()} == {1.0}


def test_job_over_stored_tables(spark, odd_dir):
    rows = run_mixing(spark, odd_dir).collect()
    assert len(rows) == 1000 and min(r.rate for r in rows) >= 0
