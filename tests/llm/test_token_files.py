from __future__ import annotations

import glob
import os
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from pluvio.llm.textblocks import TextBlock
from pluvio.llm.token_files import WordMemory, read_file, read_token_documents, run_token_files, write_token_files
from tests.llm.samples import documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def expected(texts: dict) -> dict:
    tokenizer, start, out = Tokenizer.from_file(PATH), 0, {}
    for i in sorted(texts):
        ids = tokenizer.encode(texts[i] or "", add_special_tokens=False).ids + [2]
        out[i] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    return out


def as_dict(df) -> dict:
    return {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in df.collect()}


# Made-up texts for the test, some with odd characters.
TEXTS = {
    7: "Hello  WORLD's end\n\n42nd", 3: None, 4: "", 5: "é ́x ΟΔΟΣ Σ. ΑΣ b　c", 6: "a<|endoftext|>b <|startoftext|> <|end of text|>",
    -2: "İstanbul ﬁn 東京タワー 😀😀 \x00 \x0bend", 90: "long words " * 9000, 91: "x" * 30_000,
}


def test_files_hold_what_the_tokenizer_gives(spark, scratch):
    folder = f"{scratch}/files"
    write_token_files(documents(spark, TEXTS), folder, PATH, length=64, file_tokens=50)
    assert as_dict(read_token_documents(spark, folder)) == expected(TEXTS)


def test_sequences_are_read_in_place(spark, scratch):
    write_token_files(documents(spark, TEXTS).coalesce(1), f"{scratch}/files", PATH, length=128)
    total = 0
    for path in glob.glob(f"{scratch}/files/part-*"):
        mapped = pa.memory_map(path)
        before = pa.total_allocated_bytes()
        sequences, docs = read_file(mapped)
        row = sequences.column("ids")[0].values.to_numpy()
        assert len(row) == 128 and row.dtype == np.uint16
        assert pa.total_allocated_bytes() - before < 4096
        mask = sequences.column("mask").flatten().to_numpy(zero_copy_only=False)
        assert mask.sum() == sum(docs.column("n_tokens").to_pylist()) and len(mask) % 128 == 0
        total += docs.num_rows
    assert total == len(TEXTS)


def test_repeated_null_and_no_rows(spark, scratch):
    write_token_files(documents(spark, [(1, "a"), (1, "a"), (None, "b c")]), f"{scratch}/some", PATH)
    rows = sorted((r.start, r.doc_id or 0, r.n_tokens) for r in read_token_documents(spark, f"{scratch}/some").collect())
    assert rows == [(0, 0, 3), (3, 1, 2), (5, 1, 2)]
    write_token_files(documents(spark, TEXTS).limit(0), f"{scratch}/none", PATH)
    assert read_token_documents(spark, f"{scratch}/none").count() == 0


def test_job_over_stored_tables(spark, odd_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    assert as_dict(run_token_files(spark, odd_dir)) == expected(texts)


def test_word_memory_forgets_and_stays_right():
    asked = []

    def encode(batch):
        asked.extend(batch)
        return np.concatenate([np.frombuffer(w, np.uint8).astype(np.int32) for w in batch]), np.array([len(w) for w in batch])

    memory = WordMemory(encode, limit=400)
    for texts in (["b a b", "ab  a"], ["a b ab", ""], [" ".join(f"w{k}" for k in range(40))], ["a w7 a"]):
        block = TextBlock(pa.array(texts))
        starts, ends, _ = block.words()
        ids, lengths = memory.look_up(block, starts, ends)
        assert bytes(ids.astype(np.uint8)) == b"".join("".join(texts).encode().split()) and lengths.sum() == len(ids)
    assert len(asked) == 45 and set(asked[:3]) == {b"a", b"ab", b"b"} and set(asked[-2:]) == {b"a", b"w7"}
