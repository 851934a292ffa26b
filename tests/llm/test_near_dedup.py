from __future__ import annotations

import random
from itertools import combinations

import numpy as np

from pluvio.llm import components
from pluvio.llm.components import connected_components
from pluvio.llm.near_dedup import keep_one_of_each, near_duplicates, run_near_duplicates
from tests.llm.samples import documents, words


def shingles(text: str | None, size: int) -> set:
    w = [x.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")) for x in words(text)]
    return {tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()


def expected(texts: dict, size: int) -> dict:
    """Every pair compared, and components by search."""
    sets = {i: shingles(t, size) for i, t in texts.items()}
    holders: dict = {}
    for i, s in sets.items():
        for x in s:
            holders.setdefault(x, []).append(i)
    top = {i: i for i in texts}

    def root(i):
        while top[i] != i:
            i = top[i]
        return i

    for a, b in {p for h in holders.values() for p in combinations(h, 2)}:
        common = len(sets[a] & sets[b])
        if 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common):
            x, y = sorted((root(a), root(b)))
            top[y] = x
    return {i: (len(sets[i]), root(i), root(i) == i) for i in texts}


def as_dict(rows) -> dict:
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows}


def test_equals_all_pairs(spark):
    rng = random.Random(3)
    word = lambda: f"w{rng.randrange(3000)}"
    texts: dict = {}
    for g in range(12):  # chains of copies, each a little further from the first
        text = [word() for _ in range(rng.randrange(30, 300))]
        for k in range(12):
            texts[len(texts) * 7 % 997] = " ".join(text)
            text = list(text)
            for _ in range(max(1, len(text) // 60)):
                text[rng.randrange(len(text))] = word()
    texts |= {1000: None, 1001: "", 1002: " \n", 1003: "One", 1004: "one", 1005: "one two", 1006: "ONE\ttwo", 1007: "é É", 1008: "é é"}
    long = " ".join(word() for _ in range(40_000))
    texts |= {1009: long, 1010: long + " end"}
    assert as_dict(near_duplicates(documents(spark, texts), size=4).collect()) == expected(texts, 4)


def test_thousands_of_copies_around_a_missing_middle(spark):
    """Copies of one text that is not in the table itself, many of them only just alike."""
    rng = random.Random(8)
    middle = [f"m{i}" for i in range(150)]
    texts = {}
    for i in range(2500):
        text = list(middle)
        for _ in range(rng.choice([1, 2, 3, 4, 5, 6])):
            text[rng.randrange(len(text))] = f"w{rng.randrange(40)}"
        texts[i] = " ".join(text[: rng.choice([148, 149, 150])])
    sets = [shingles(t, 4) for t in texts.values()]
    number = {s: n for n, s in enumerate(set().union(*sets))}
    holds = np.zeros((len(sets), len(number)), np.float32)
    for i, s in enumerate(sets):
        holds[i, [number[x] for x in s]] = 1
    common, sizes = holds @ holds.T, holds.sum(1)
    linked = 180 * common >= 80 * (sizes[:, None] + sizes)
    top = np.arange(len(sets))
    while True:
        lowest = np.where(linked, top, len(sets)).min(1)
        if (lowest == top).all():
            break
        top = lowest
    assert len(set(top)) > 20  # some copies are linked with nothing
    found = as_dict(near_duplicates(documents(spark, texts), size=4).collect())
    assert {i: c for i, (_, c, _) in found.items()} == dict(enumerate(top.tolist()))


def test_repeated_rows_null_ids_and_empty_table(spark):
    docs = documents(spark, [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (3, "A b c d e f")])
    assert as_dict(near_duplicates(docs).collect()) == {1: (2, 1, True), 3: (2, 1, False)}
    assert sorted(r.doc_id or 0 for r in keep_one_of_each(docs).collect()) == [0, 1, 1]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    order = list(range(200))
    random.Random(1).shuffle(order)
    links = spark.createDataFrame([*zip(order, order[1:]), (500, 501), (502, 501), (600, 600)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(200)} | {500: 500, 501: 500, 502: 500}


def test_components_are_the_same_for_few_and_for_many_links(spark, monkeypatch):
    rng = random.Random(5)
    links = spark.createDataFrame([(rng.randrange(300), rng.randrange(300)) for _ in range(170)], "a long, b long")
    few = sorted(map(tuple, connected_components(links).collect()))
    monkeypatch.setattr(components, "FEW_LINKS", 0)
    assert few == sorted(map(tuple, connected_components(links).collect()))
    assert connected_components(links.limit(0)).count() == 0


def test_few_links_take_few_jobs(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(50)], "a long, b long")
    spark.sparkContext.setJobGroup("few links", "components of few links")
    try:
        assert connected_components(links).count() == 51
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("few links")) <= 10


def test_job_over_stored_tables(spark, odd_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    assert as_dict(run_near_duplicates(spark, odd_dir).collect()) == expected(texts, 4)
