from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from pluvio.llm.passage_dedup import remove_repeated_passages, run_passage_dedup
from tests.llm.samples import documents, words


def expected(texts: dict, size: int = 20) -> dict:
    """The same rule window by window, in document order."""
    seen, out = set(), {}
    for i in sorted(texts):
        w = words(texts[i])
        lost = set()
        for s in range(len(w) - size + 1):
            run = tuple(w[s : s + size])
            if run in seen:
                lost.update(range(s, s + size))
            seen.add(run)
        out[i] = (len(w), len(lost), " ".join(x for k, x in enumerate(w) if k not in lost))
    return out


def made_up_texts() -> dict:
    rng = random.Random(5)
    word = lambda: rng.choice("alpha beta gamma delta épsilon Zeta eta theta iota kappa".split()) + str(rng.randrange(50))
    passage = [word() for _ in range(60)]
    texts = {i: " ".join(word() for _ in range(rng.randrange(5, 60))) for i in range(40)}
    for i in (3, 8, 21):
        texts[i] = texts[i] + "\n " + "  ".join(passage[i : i + 35]) + "\t" + texts[i + 1]
    texts[30] = " ".join(passage * 3)
    texts[31] = "same " * 45
    texts[32] = texts[31] + "end"
    texts[33] = " ".join(passage[:19])
    texts[34], texts[35] = None, ""
    texts[36] = " ".join(word() for _ in range(30_000)) + " " + " ".join(passage)
    texts[37] = texts[36]
    return texts


def test_equals_window_by_window_rule(spark):
    texts = made_up_texts()
    rows = remove_repeated_passages(documents(spark, texts), log_cells=20).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text or "") for r in rows} == expected(texts)


def test_a_full_sketch_changes_nothing(spark):
    texts = made_up_texts()
    rows = remove_repeated_passages(documents(spark, texts), log_cells=10).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text or "") for r in rows} == expected(texts)


def test_repeated_rows_null_ids_and_taken_names(spark):
    text = " ".join(f"w{i}" for i in range(25))
    docs = documents(spark, [(1, text), (1, text), (None, text), (2, text)]).withColumn("n_words", F.lit("mine")).withColumn("holder", F.lit(1))
    rows = remove_repeated_passages(docs, log_cells=16).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.holder, r._n_words, r.n_removed) for r in rows) == [
        (0, "mine", 1, 25, 0), (1, "mine", 1, 25, 0), (1, "mine", 1, 25, 0), (2, "mine", 1, 25, 25)]
    assert remove_repeated_passages(docs.limit(0), log_cells=16).count() == 0


def test_job_over_stored_tables(spark, odd_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    want = {i: (n, d, hashlib.sha256(t.encode()).hexdigest()) for i, (n, d, t) in expected(texts).items()}
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in run_passage_dedup(spark, odd_dir).collect()} == want
