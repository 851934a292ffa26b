from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from pluvio.llm.secrets import find_secrets, run_secrets
from tests.llm.samples import documents

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def expected(text: str | None) -> list[tuple[str, int, int]]:
    text = text or ""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(("assign", "access", "hex")[k], a, b) for a, k, b in sorted(found)]


# All credentials here are made up for the test.
rng = random.Random(4)
HEX = ["".join(rng.choice("0123456789abcdef") for _ in range(32)) for _ in range(40)]
KEYS = ["".join(rng.choice("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz0123456789") for _ in range(36)) for _ in range(40)]
TEXTS = {
    **{i: f"the ordinary gardener kept notes_about_flowers {HEX[i]} token = '{KEYS[i]}' and other_readable_names" for i in range(40)},
    50: "é😀 password: token: abcdef1234 secret=secret=abcdefgh API_KEY=\"short\" apikey='longenough'",
    51: "AKIAAKIA" + "X" * 14 + " AKIA" + "Z" * 15 + " AKIA" + "Q1" * 8,
    52: "alone stands Zk3vQ9xLm2RtY7pWd4NsB8hJ in the text, with release_notes_for_version_2024 beside it",
    53: None, 54: "", 55: (HEX[0] + " ") * 3000,
}


def test_equals_plain_search_and_adds_random_strings(spark):
    rows = find_secrets(documents(spark, TEXTS)).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        assert [(s.kind, s.begin, s.end) for s in r.secrets if s.kind != "random"] == expected(r.text), r.doc_id
    extra = {r.doc_id: [r.text[s.begin : s.end] for s in r.secrets if s.kind == "random"] for r in rows}
    assert {i: x for i, x in extra.items() if x} == {52: ["Zk3vQ9xLm2RtY7pWd4NsB8hJ"]}


def test_finds_keys_of_letters_alone_and_short_ones_but_no_names_or_numbers(spark):
    keys = ["ZkvQxLmRtYpWdNsBhJcG", "qT7vXz2LkW9mBr4H", "HgXwPzKqVbTjRmYf"]
    ordinary = ["understandable", "release_notes_for_version_2024", "4363361756619572", "--------------------", "XXXXXXXXXXXXXXXX", "getOrdinaryFlowerNames", "ORDINARY/GARDENERS"]
    texts = TEXTS | {100 + i: f"the gardener kept {x} beside the flowers" for i, x in enumerate(keys + ordinary)}
    texts |= {200 + i: f"ordinary people understand readable gardening notes in {1990 + i} and {10**7 + 7919 * i}" for i in range(40)}
    rows = [r for r in find_secrets(documents(spark, texts)).collect() if r.doc_id >= 100]
    assert sorted(r.text[s.begin : s.end] for r in rows for s in r.secrets) == sorted(keys)


def test_repeated_rows_null_ids_and_empty_table(spark):
    text = f"token={HEX[1]}"
    docs = documents(spark, [(1, text), (1, text), (None, text), (1, "none")]).withColumn("secrets", F.lit("mine"))
    rows = find_secrets(docs).collect()
    assert sorted((r.doc_id or 0, r.secrets, len(r._secrets)) for r in rows) == [(0, "mine", 2), (1, "mine", 0), (1, "mine", 2), (1, "mine", 2)]
    assert find_secrets(docs.limit(0)).count() == 0


def test_job_over_stored_tables(spark, odd_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    for r in run_secrets(spark, odd_dir).collect():
        want = expected(texts[r.doc_id])
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(s[0] == k for s in want) for k in ("assign", "access", "hex")]
        assert r.base_sha256 == hashlib.sha256(",".join("%s:%d:%d" % s for s in want).encode()).hexdigest()
