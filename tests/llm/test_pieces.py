from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

import sentencepiece

from pluvio.llm.pieces import PieceModel, decode_pieces, encode_pieces, run_pieces
from tests.llm.samples import documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def all_segmentations(model: PieceModel, text: bytes) -> list[tuple[float, list[int]]]:
    """Every way to cut ``text`` into pieces, best first."""
    pieces: dict[bytes, list[int]] = {}
    for i, (a, n) in enumerate(zip(model.begins, model.lengths)):
        if n:
            pieces.setdefault(model.bytes[a : a + n].tobytes(), []).append(i)

    def cuts(rest: bytes):
        if not rest:
            yield 0.0, []
        for n in range(1, len(rest) + 1):
            for i in pieces.get(rest[:n], []):
                for score, ids in cuts(rest[n:]):
                    yield model.score[i] + score, [i, *ids]

    return sorted(cuts(text), key=lambda x: -x[0])


def applied(ids: list[int], edits) -> list[int]:
    for e in sorted(edits, key=lambda e: -e.at):
        ids = ids[: e.at] + list(e.ids) + ids[e.at + e.drop :]
    return ids


def test_n_best_equals_full_enumeration(spark):
    model = PieceModel(PATH)
    texts = {1: "the cats", 2: "a b c", 3: "unhappy", 4: "é  x", 5: "\n\nhi", 6: "€uro", 7: "x"}
    for r in encode_pieces(documents(spark, texts), PATH, n=6).collect():
        want = all_segmentations(model, b" " + texts[r.doc_id].encode())[:6]
        assert r.score == pytest.approx(want[0][0])
        assert [x.score for x in r.runners_up] == pytest.approx([s for s, _ in want[1:]])
        by_ids = {tuple(ids): s for s, ids in all_segmentations(model, b" " + texts[r.doc_id].encode())}
        found = [r.ids, *(applied(r.ids, x.edits) for x in r.runners_up)]
        assert len({tuple(x) for x in found}) == len(found)
        assert [by_ids[tuple(x)] for x in found] == pytest.approx([s for s, _ in want])


def test_round_trip_of_odd_texts(spark):
    rng = random.Random(8)
    texts = {i: "".join(rng.choice(["a", "the", " ", "  ", "\n", "é", "東京", "😀", "\x00", "▁", "ing"]) for _ in range(rng.randrange(60))) for i in range(80)}
    texts |= {100: "", 101: " ", 102: "z" * 20_000, 103: "many words here " * 5000}
    encoded = encode_pieces(documents(spark, texts), PATH)
    assert encoded.where("not restored").count() == 0
    assert {r.doc_id: r.text for r in decode_pieces(encoded, PATH).collect()} == texts


def test_null_repeated_and_taken_names(spark):
    docs = documents(spark, [(1, None), (2, "a"), (2, "a"), (None, "a")]).withColumn("ids", F.lit("mine"))
    rows = encode_pieces(docs, PATH).collect()
    assert len(rows) == 4 and all(r.ids == "mine" and r.restored for r in rows)
    assert len({tuple(r._ids) for r in rows if r.text}) == 1
    assert encode_pieces(docs.limit(0), PATH).count() == 0


def test_job_over_stored_tables(spark, odd_dir):
    rows = run_pieces(spark, odd_dir)
    assert rows.count() == 1000 and rows.where("not restored or size(runners_up) = 0").count() == 0


def test_lone_byte_pieces_decode(spark):
    model = sentencepiece.SentencePieceProcessor(model_file=PATH)
    start, end = model.piece_to_id("<0xE2>"), model.piece_to_id("<0x98>")
    rows = spark.createDataFrame([(1, [start]), (2, [*model.encode("a"), start, end]), (3, [])], "doc_id long, ids array<int>")
    assert {r.doc_id: r.text for r in decode_pieces(rows, PATH).collect()} == {1: "�", 2: "a�", 3: ""}
