from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from pluvio.llm.toxicity import fit_toxicity_model, run_toxicity, score_toxicity
from pluvio.sources.tables import read_table
from tests.llm.samples import documents


def test_held_out_documents(spark, sf001):
    labels = {r.doc_id: r.toxic for r in read_table(spark, sf001, "labels").collect()}
    rows = run_toxicity(spark, sf001).collect()
    assert len(rows) == read_table(spark, sf001, "documents").count()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    known = [(r.predicted, labels[r.doc_id]) for r in rows if r.held_out and r.doc_id in labels]
    assert np.mean([p == y for p, y in known]) > 0.9


def test_learns_words_in_long_texts_and_handles_odd_rows(spark):
    calm = "the river runs slowly past the old town and its quiet gardens "
    # Made-up insults for the test.
    texts = {i: calm * (1 + i % 7) + ("you utter blockhead " if i % 3 == 0 else "you kind person " * (i % 2)) + calm for i in range(120)}
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in texts], "doc_id long, toxic int")
    model = fit_toxicity_model(documents(spark, texts), labels)
    new = documents(spark, [(1, calm * 900 + "You utter blockhead! " + calm * 900), (2, calm * 5), (3, None), (3, ""), (None, "you utter blockhead")])
    rows = score_toxicity(new.withColumn("score", F.lit("mine")), model).collect()
    assert sorted((r.doc_id or 0, r.score, r.predicted) for r in rows) == [(0, "mine", 1), (1, "mine", 1), (2, "mine", 0), (3, "mine", 0), (3, "mine", 0)]
    assert score_toxicity(new.limit(0), model).count() == 0


def test_without_labels(spark):
    docs = documents(spark, {1: "a b", 2: None})
    model = fit_toxicity_model(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert [r.predicted for r in score_toxicity(docs, model).collect()] in ([0, 0], [1, 1])
