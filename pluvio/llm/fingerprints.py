"""Short fingerprints of texts that stay alike when the texts do.

Every run of three bytes is hashed to one of 512 buckets and counted. Each bucket then
gets two bits that say in which quarter of the text's own counts it lies, so the
fingerprint does not depend on how long the text is; the length is coded beside them, by
its logarithm. A changed passage moves few buckets to another quarter, so the share of
buckets that differ, and by how much, tells how much of two texts is shared.

``fingerprint`` and ``likeness`` are column functions::

    docs.withColumn("fingerprint", fingerprint("text"))
    pairs.where(likeness("left_fingerprint", "right_fingerprint") > 0.9)
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pluvio.llm.textblocks import TextBlock, blocks, mix, owner

BUCKETS = 512
LENGTH_STEPS = 8  # codes for each doubling of the length
_LENGTH_SPAN = 8 * LENGTH_STEPS  # texts 256 times as long as others differ as much as they can
_LENGTH_SHARE = 0.2  # of the whole difference
_UNRELATED = 1.25  # mean distance of two quarters drawn at random
_CUTS = [BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]


def bucket_counts(block: TextBlock) -> np.ndarray:
    """How many of each text's byte triplets fall in each bucket, a row per text."""
    n = len(block)
    data = block.data.astype(np.uint64)
    triplets = (data[:-2] << np.uint64(16)) | (data[1:-1] << np.uint64(8)) | data[2:]
    text = np.repeat(np.arange(n), np.diff(block.offsets))
    within = text[2:] == text[:-2]
    cells = text[2:][within] * BUCKETS + (mix(triplets[within]) >> np.uint64(55)).astype(np.int64)
    return np.bincount(cells, minlength=n * BUCKETS).reshape(n, BUCKETS)


def quarters(counts: np.ndarray) -> np.ndarray:
    """0 to 3 for each bucket: how many of its row's three quartiles its count exceeds."""
    cuts = np.partition(counts, _CUTS, axis=1)[:, _CUTS]
    return (counts[:, :, None] > cuts[:, None, :]).sum(axis=2, dtype=np.uint8)


@F.arrow_udf(T.StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """The fingerprint of each text, 260 hexadecimal digits: four for the length, then the
    buckets. Equal texts have equal ones, null and empty texts all zeros."""
    found = []
    for batch in blocks([pa.RecordBatch.from_arrays([texts], ["text"])]):
        block = TextBlock(batch.column("text"))
        length = np.round(LENGTH_STEPS * np.log2(np.diff(block.offsets) + 1)).astype(">u2")
        codes = quarters(bucket_counts(block)).reshape(len(block), -1, 4)
        packed = codes @ np.array([64, 16, 4, 1], np.uint8)
        found += [a.tobytes().hex() + b.tobytes().hex() for a, b in zip(length, packed)]
    return pa.array(found, pa.string())


def _parts(fingerprints: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The lengths and quarters that fingerprints hold."""
    raw = np.frombuffer(bytes.fromhex("".join(fingerprints.to_pylist())), np.uint8).reshape(len(fingerprints), -1)
    codes = (raw[:, 2:, None] >> np.array([6, 4, 2, 0], np.uint8)) & np.uint8(3)
    return raw[:, 0] * 256.0 + raw[:, 1], codes.reshape(len(raw), -1).astype(np.int8)


@F.arrow_udf(T.DoubleType())
def likeness(left: pa.Array, right: pa.Array) -> pa.Array:
    """How alike two fingerprints are, from 0 to 1; 1 if they are equal, null if one is null.

    It is one minus the mean distance of the buckets' quarters, measured against that of
    unrelated texts and at most 1, and, for a fifth, of the lengths' logarithms.
    """
    known = np.asarray(left.is_valid()) & np.asarray(right.is_valid())
    out = np.full(len(left), np.nan)
    if known.any():
        (n, a), (m, b) = (_parts(x.filter(pa.array(known))) for x in (left, right))
        lengths = np.minimum(np.abs(n - m) / _LENGTH_SPAN, 1)
        buckets = np.minimum(np.abs(a - b).mean(axis=1) / _UNRELATED, 1)
        out[known] = (1 - _LENGTH_SHARE) * (1 - buckets) + _LENGTH_SHARE * (1 - lengths)
    return pa.array(out, mask=~known)
