from __future__ import annotations

import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from pluvio.llm.boosted_trees import fit_boosted_trees
from pluvio.llm.quality import COUNTS, fit_quality_model, judge_quality, run_quality_rules
from pluvio.sources.tables import read_table
from tests.llm.samples import documents, words


def expected_counts(text: str | None) -> tuple:
    text = text or ""
    w = words(text)
    lines = [x for x in text.split("\n") if words(x)]
    runs = Counter(tuple(w[i : i + 8]) for i in range(len(w) - 7))
    covered = {j for i in range(len(w) - 7) if runs[tuple(w[i : i + 8])] > 1 for j in range(i, i + 8)}
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_counts_equal_plain_python(spark, odd_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    rows = run_quality_rules(spark, odd_dir).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = expected_counts(texts[r.doc_id])
        assert tuple(r[c] for c in COUNTS) == want
        assert r.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert not (r.kept and r.base_failed)


def test_held_out_accuracy(spark, sf001):
    docs, labels = read_table(spark, sf001, "documents"), read_table(spark, sf001, "labels")
    model = fit_quality_model(docs, labels.where("doc_id % 3 != 0"))
    judged = judge_quality(docs, model).join(labels.where("doc_id % 3 = 0"), "doc_id").where("not base_failed")
    rows = judged.select("quality", "kept").collect()
    good = [r.kept for r in rows if r.quality == 1]
    poor = [r.kept for r in rows if r.quality == 0]
    assert np.mean(good) > 0.97 and np.mean(poor) < 0.2


def test_scores_follow_constraints():
    rng = np.random.default_rng(0)
    x = rng.random((2000, 3))
    y = (x[:, 0] + 0.3 * np.sin(9 * x[:, 1]) + 0.3 * rng.random(2000) < 0.7).astype(float)
    trees = fit_boosted_trees(x, y, [-1, 0, 1])
    assert np.mean((trees.score(x) > 0.5) == y) > 0.85
    for feature, sign in ((0, -1), (2, 1)):
        rows = np.repeat(rng.random((50, 3)), 40, 0)
        rows[:, feature] = np.tile(np.linspace(-0.5, 1.5, 40), 50)
        assert (sign * np.diff(trees.score(rows).reshape(50, 40), axis=1) >= -1e-12).all()


def test_odd_rows_and_taken_names(spark):
    docs = documents(spark, [(1, None), (1, ""), (None, "word " * 30), (4, " ".join(f"w{i}" for i in range(40)))])
    labels = spark.createDataFrame([], "doc_id long, quality int")
    rows = judge_quality(docs.withColumn("kept", F.lit("mine")), fit_quality_model(docs, labels)).collect()
    assert sorted((r.doc_id or 0, r.kept, r._kept) for r in rows) == [
        (0, "mine", False), (1, "mine", False), (1, "mine", False), (4, "mine", True)]
    assert judge_quality(docs.limit(0), fit_quality_model(docs, labels)).count() == 0
