from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pluvio.llm.word_runs import collapse_runs, find_runs
from tests.llm.samples import documents, words


def expected(w: list, least: int = 24, times: int = 3) -> list[tuple[int, int, int]]:
    """Every stretch of every period, word by word; the smallest period of equal stretches."""
    found = {}
    for q in range(1, len(w) // times + 1):
        start = None
        for i in range(len(w) - q + 1):
            if i < len(w) - q and w[i] == w[i + q]:
                start = i if start is None else start
            elif start is not None:
                if i + q - start >= max(least, times * q):
                    found.setdefault((start, i + q - start), q)
                start = None
    return sorted((s, n, q) for (s, n), q in found.items())


def collapsed(w: list, runs: list) -> str:
    lost = {k for s, n, q in runs for k in range(s + q, s + n)}
    return " ".join(x for k, x in enumerate(w) if k not in lost)


@pytest.mark.parametrize("seed", range(6))
def test_runs_of_short_alphabets(seed):
    rng = random.Random(seed)
    for _ in range(150):
        items = [rng.randrange(rng.choice([1, 2, 3])) for _ in range(rng.randrange(1, 60))]
        least, times = rng.choice([(2, 2), (4, 2), (6, 3), (24, 3)])
        start, end, period = find_runs(np.array(items), least, times)
        assert list(zip(start.tolist(), (end - start).tolist(), period.tolist())) == expected(items, least, times)


def made_up_texts() -> dict:
    rng = random.Random(3)
    word = lambda: rng.choice("alpha beta gamma épsilon Zeta".split()) + str(rng.randrange(9))
    texts = {i: " ".join(word() for _ in range(rng.randrange(1, 80))) for i in range(20)}
    for i in range(20, 60):
        period = [word() for _ in range(rng.randrange(1, 30))]
        many = (period * 60)[: rng.randrange(20, 130)]
        texts[i] = texts[i - 20] + "\n" + "  ".join(many) + "\t" + texts[(i * 7) % 20]
    texts[60], texts[61], texts[62] = None, "", " \n "
    texts[63] = "same " * 24
    texts[64] = "same " * 23
    texts[65] = ("a b a b a b a b " * 4 + "c ") * 5
    texts[66] = texts[65] + texts[30] + " " + texts[65]
    texts[67] = " ".join(f"w{i}" for i in range(3000)) + " x y" * 2000
    return texts


def test_equals_word_by_word_rule(spark):
    texts = made_up_texts()
    for r in collapse_runs(documents(spark, texts)).collect():
        w = words(texts[r.doc_id])
        runs = expected(w) if r.doc_id != 67 else [(3000, 4000, 2)]
        assert [tuple(x) for x in r.runs] == runs, r.doc_id
        assert r.text == (None if texts[r.doc_id] is None else collapsed(w, runs))


def test_copies_in_one_block_stay_apart(spark):
    text = " ".join(f"w{i}" for i in range(40))
    rows = collapse_runs(documents(spark, [(k, text) for k in range(9)]).coalesce(1)).collect()
    assert all(r.runs == [] and r.text == text for r in rows)


def test_repeated_rows_null_ids_taken_names_and_no_rows(spark):
    docs = documents(spark, [(1, "no " * 30), (1, "no " * 30), (None, "no " * 30)]).withColumn("runs", F.lit("mine"))
    assert [(r.runs, r.text, [tuple(x) for x in r._runs]) for r in collapse_runs(docs).collect()] == [("mine", "no", [(0, 30, 1)])] * 3
    assert collapse_runs(docs.limit(0)).count() == 0


def test_a_very_long_run():
    start, end, period = find_runs(np.concatenate([[7, 8], np.tile([1, 2, 3], 100_000), [9]]), 24, 3)
    assert (start.tolist(), end.tolist(), period.tolist()) == ([2], [300_002], [3])
